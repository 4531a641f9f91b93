-- uses: named_loads
SELECT target AS table_name,
    regexp_replace(
        regexp_replace(first_error, '\B''[^'']*''|"[^"]*"|«[^»]*»|[0-9]+', '#', 'g'), '(?s): .+', ': #') AS error_kind,
    count(*) AS attempts, count(DISTINCT file_name) AS files, coalesce(sum(error_count), 0)::BIGINT AS error_count,
    min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM named_loads
WHERE first_error IS NOT NULL
GROUP BY 1, 2
