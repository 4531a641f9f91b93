-- uses: fact_flights
SELECT 'id' AS lookup, * FROM fact_flights WHERE transactionid IN ('10000500', '10001234', '10001900', '77')
UNION ALL
SELECT 'airline', * FROM fact_flights WHERE airline = 'X5'
