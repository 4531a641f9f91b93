-- uses: marked_statements
SELECT query_id, user_name, query_text, start_time, elapsed_ms, status
FROM marked_statements
WHERE reads_view
ORDER BY start_time DESC, query_id DESC
LIMIT 10
