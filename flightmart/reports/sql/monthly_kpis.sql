-- uses: vw_flights
WITH months AS (
    SELECT year, month, count(*) AS flights, 100 * avg(1 - depdelaygt15) FILTER (cancelled = 0) AS pct_on_time,
        100 * avg(cancelled) AS pct_cancelled
    FROM vw_flights
    GROUP BY ALL
)
SELECT months.*, earlier.flights AS last_year_flights, earlier.pct_on_time AS last_year_pct_on_time,
    earlier.pct_cancelled AS last_year_pct_cancelled
FROM months LEFT JOIN months AS earlier ON earlier.year = months.year - 1 AND earlier.month = months.month
ORDER BY months.year, months.month
