-- uses: vw_flights, incremental_load, vw_flights of merged_flights
SELECT stage, airline, airlinename, year, count(*) AS flights, count(*) FILTER (depdelay > 15) AS delayed_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights, max(flightdate) AS latest_flightdate
FROM (
    SELECT 'built' AS stage, * FROM vw_flights
    UNION ALL SELECT 'loaded', * FROM incremental_load
    UNION ALL SELECT 'refreshed', * FROM vw_flights_of_merged_flights
)
GROUP BY ALL
