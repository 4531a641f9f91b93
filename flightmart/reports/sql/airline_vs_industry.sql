-- uses: vw_flights
WITH rates AS (
    SELECT airlinename, count(*) AS flights,
        100 * avg(depdelaygt15) AS pct_delayed, 100 * avg(cancelled) AS pct_cancelled,
        (SELECT 100 * avg(depdelaygt15) FROM vw_flights) AS industry_pct_delayed,
        (SELECT 100 * avg(cancelled) FROM vw_flights) AS industry_pct_cancelled
    FROM vw_flights
    GROUP BY airlinename
)
SELECT *, pct_delayed - industry_pct_delayed AS delay_gap, pct_cancelled - industry_pct_cancelled AS cancellation_gap
FROM rates
