-- uses: fact_flights, dim_airline, dim_airport, dim_date
SELECT 'airline' AS relation, count(*) AS orphans, count(*) - count(airline) AS null_keys,
    count(DISTINCT airline) AS unknown_keys
FROM fact_flights ANTI JOIN dim_airline USING (airline)
UNION ALL
SELECT 'origin', count(*), count(*) - count(origairport), count(DISTINCT origairport)
FROM fact_flights ANTI JOIN dim_airport ON airport = origairport
UNION ALL
SELECT 'destination', count(*), count(*) - count(destairport), count(DISTINCT destairport)
FROM fact_flights ANTI JOIN dim_airport ON airport = destairport
UNION ALL
SELECT 'date', count(*), count(*) - count(flightdate), count(DISTINCT flightdate)
FROM fact_flights ANTI JOIN dim_date ON date = flightdate
