-- uses: vw_flights
SELECT airlinename, count(*) AS total_flights, 100 * count(*) FILTER (depdelay > 15) / count(*) AS pct_delayed
FROM vw_flights
GROUP BY ALL
ORDER BY pct_delayed, airlinename
