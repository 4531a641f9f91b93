-- uses: fact_flights of first_deliveries
WITH windowed AS (
    SELECT airline, depdelay, flightdate - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM fact_flights_of_first_deliveries
    WHERE cancelled = 0 AND flightdate IS NOT NULL AND airline IS NOT NULL
)
SELECT airline, window_start, window_start + 7 AS window_end, count(*) AS flights,
    count(*) FILTER (depdelay > 15) AS delayed_flights, 100 * (flights - delayed_flights) / flights AS pct_on_time
FROM windowed
GROUP BY airline, window_start
