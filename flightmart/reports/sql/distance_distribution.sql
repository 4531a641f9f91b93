-- uses: verify_distance_bins
WITH bins AS (
    SELECT *, sum(flights) OVER () AS everything FROM verify_distance_bins
)
SELECT distancegroup, flights,
    (((20000 * flights + everything) // (2 * everything))::INT * 0.01)::DECIMAL(5, 2) AS pct_of_total
FROM bins
ORDER BY avg_distance NULLS LAST, distancegroup NULLS FIRST
