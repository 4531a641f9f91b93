-- uses: named_loads
WITH days AS (
    SELECT loaded_at::DATE AS load_date, target AS table_name, count(*) AS attempts,
        count(*) FILTER (status IN ('failed', 'aborted')) AS failed_attempts,
        coalesce(sum(rows_parsed), 0)::BIGINT AS rows_parsed, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
        coalesce(sum(error_count), 0)::BIGINT AS error_count
    FROM named_loads
    GROUP BY 1, 2
)
SELECT *, 100 * rows_loaded / nullif(rows_parsed, 0) AS success_rate, success_rate > 95 IS TRUE AS meets_target
FROM days
