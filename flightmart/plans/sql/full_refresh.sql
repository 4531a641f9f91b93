-- uses: fact_flights, fact_flights of newest_deliveries
SELECT *, 'kept' AS action FROM fact_flights ANTI JOIN fact_flights_of_newest_deliveries USING (transactionid)
UNION ALL
SELECT *, if(transactionid IN (SELECT transactionid FROM fact_flights), 'replaced', 'inserted')
FROM fact_flights_of_newest_deliveries
