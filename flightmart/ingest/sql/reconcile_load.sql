-- uses: load_rejects
SELECT file_name, count(*) FILTER (line_no > 1) AS rows_parsed, rows_parsed - count(reason) AS rows_loaded,
    count(reason) AS error_count, min(line_no) FILTER (reason IS NOT NULL) AS first_error_line,
    CASE WHEN error_count = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END AS status
FROM flight_lines LEFT JOIN load_rejects USING (file_name, line_no)
GROUP BY file_name
