WITH shapes AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start,
        translate(query_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_replace($$'(?:[^']|'')*'|\b[0-9]+(?:\.[0-9]+)?$$, '?', 'g')
            .regexp_replace('[[:space:]]+', ' ', 'g')
            .regexp_replace('\?(?: ?, ?\?)+', '?', 'g')
            .trim(' ') AS statement,
        count(*) AS runs, coalesce(sum(elapsed_ms), 0)::BIGINT AS total_elapsed_ms,
        coalesce(sum(bytes_scanned), 0)::BIGINT AS bytes_scanned
    FROM query_log
    WHERE query_text IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY total_elapsed_ms DESC, statement))::INT AS position
FROM shapes
QUALIFY position <= 10
