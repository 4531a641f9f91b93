-- uses: named_loads
WITH months AS (
    SELECT target AS table_name, date_trunc('month', loaded_at)::DATE AS month_start,
        coalesce(sum(rows_loaded), 0)::BIGINT AS rows_added, coalesce(sum(file_bytes), 0)::BIGINT AS bytes_added
    FROM named_loads
    WHERE status IN ('loaded', 'partial')
    GROUP BY 1, 2
)
SELECT *, (sum(rows_added) OVER so_far)::BIGINT AS total_rows, (sum(bytes_added) OVER so_far)::BIGINT AS total_bytes,
    100 * rows_added / nullif(sum(rows_added) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS growth_pct
FROM months
WINDOW so_far AS (PARTITION BY table_name ORDER BY month_start)
