-- uses: vw_flights
SELECT distancegroup, count(*) AS flights, avg(depdelay) AS avg_delay, count(*) FILTER (cancelled = 1) AS cancellations,
    100 * count(*) FILTER (depdelay > 15) / count(*) AS pct_delayed
FROM vw_flights
GROUP BY ALL
ORDER BY distancegroup NULLS LAST
