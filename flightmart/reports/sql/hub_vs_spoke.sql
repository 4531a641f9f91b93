-- uses: vw_flights
WITH hubs AS (
    SELECT origairport FROM vw_flights GROUP BY origairport ORDER BY count(*) DESC, origairport LIMIT 10
), classed AS (
    SELECT *, if(origairport IN (SELECT origairport FROM hubs), 'hub', 'spoke') AS airport_class FROM vw_flights
)
SELECT airport_class, count(DISTINCT origairport) AS airports, count(*) AS flights,
    100 * avg(depdelaygt15) AS pct_delayed, avg(depdelay) AS avg_delay, 100 * avg(cancelled) AS pct_cancelled
FROM classed
GROUP BY ALL
