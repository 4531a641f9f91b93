-- uses: marked_statements
SELECT date_trunc('week', start_time)::DATE AS week_start, reads_view, count(*) AS queries,
    count(*) FILTER (status = 'failed') AS failed_queries, count(DISTINCT user_name) AS users,
    avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms,
    first(query_id ORDER BY elapsed_ms DESC, query_id) FILTER (elapsed_ms IS NOT NULL) AS slowest_query_id,
    coalesce(sum(bytes_scanned), 0)::BIGINT AS bytes_scanned
FROM marked_statements
GROUP BY 1, 2
