-- uses: flown_flights
WITH airports AS (
    SELECT origairport, count(*) AS flights, sum(depdelaygt15) AS delayed, avg(depdelay) AS avg_delay
    FROM flown_flights
    GROUP BY ALL
    HAVING flights > 100
)
SELECT origairport, flights, 100 * delayed / flights AS pct_delayed, avg_delay,
    (SELECT 1 + count(*) FROM airports AS other WHERE other.delayed * own.flights > own.delayed * other.flights)::INT
        AS delay_rank
FROM airports AS own
