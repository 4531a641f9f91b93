WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS position, unnest(fields) AS text
    FROM (SELECT *, string_split(line, '|') AS fields FROM flight_lines)
), examined AS (
    SELECT header.file_name, header.position, header.text AS column_name, cell.line_no, nullif(cell.text, '') AS value
    FROM (SELECT * FROM cells WHERE line_no = 1) AS header
    LEFT JOIN (SELECT * FROM cells WHERE line_no > 1) AS cell USING (file_name, width, position)
)
SELECT file_name, position::INT AS position, column_name,
    CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'number'
        WHEN bool_and(lower(value) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')) THEN 'boolean'
        ELSE 'text'
    END AS inferred_type,
    if(inferred_type = 'number', max(length(regexp_extract(value, '[0-9]+'))), NULL)::INT AS integer_digits,
    if(inferred_type = 'number', max(length(split_part(value, '.', 2))), NULL)::INT AS fraction_digits,
    count(line_no) > count(value) AS nullable
FROM examined
GROUP BY file_name, position, column_name
