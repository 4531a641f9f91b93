-- uses: vw_flights
WITH routes AS (
    SELECT origairport, destairport, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS cancellations,
        100 * cancellations / total_flights AS cancellation_rate
    FROM vw_flights
    GROUP BY origairport, destairport
)
SELECT *,
    (row_number() OVER (ORDER BY cancellation_rate DESC, total_flights DESC, origairport, destairport))::INT AS position
FROM routes
WHERE total_flights >= 10
ORDER BY position
LIMIT 20
