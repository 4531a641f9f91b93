-- Each data line with its 31 unquoted fields; null fields if its shape is wrong.
WITH grammar AS (
    SELECT *, '"(?:[^"]|"")*"|[^"|][^|]*|' AS field FROM flight_lines WHERE line_no > 1
)
SELECT file_name, line_no, line,
    CASE WHEN regexp_full_match(line || '|', '(?:(?:' || field || ')\|){31}') THEN [
        nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), '')
        FOR text IN regexp_extract_all(line || '|', '(' || field || ')\|', 1)
    ] END AS fields
FROM grammar
