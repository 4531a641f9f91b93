-- uses: fact_flights, dim_airline, dim_airport
WITH codes AS (
    SELECT 'airline' AS dimension, airline AS code, count(*) AS versions FROM dim_airline GROUP BY airline
    UNION ALL
    SELECT 'airport', airport, count(*) FROM dim_airport GROUP BY airport
), uses (dimension, code, used) AS (
    SELECT 'airline', airline, 1 FROM fact_flights
    UNION ALL SELECT 'airport', origairport, 1 FROM fact_flights
    UNION ALL SELECT 'airport', nullif(destairport, origairport), 1 FROM fact_flights
)
SELECT dimension, code, versions, count(used) AS flights
FROM codes LEFT JOIN uses USING (dimension, code)
WHERE versions > 1
GROUP BY ALL
