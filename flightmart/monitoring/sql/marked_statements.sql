-- The statement log with whether each text mentions the view. ILIKE would also fold non-ASCII letters.
SELECT *, translate(query_text, 'VWFLIGHTS', 'vwflights') LIKE '%vw_flights%' IS TRUE AS reads_view FROM query_log
