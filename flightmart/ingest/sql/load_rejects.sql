-- uses: split_lines
WITH typed_columns (position, column_name, digits) AS (
    VALUES
        (1, 'transactionid', 9), (2, 'flightdate', 8), (6, 'flightnum', 4), (17, 'crsdeptime', 4), (18, 'deptime', 4),
        (19, 'depdelay', 4), (20, 'taxiout', 4), (21, 'wheelsoff', 4), (22, 'wheelson', 4), (23, 'taxiin', 4),
        (24, 'crsarrtime', 4), (25, 'arrtime', 4), (26, 'arrdelay', 4), (27, 'crselapsedtime', 3),
        (28, 'actualelapsedtime', 3), (29, 'cancelled', NULL), (30, 'diverted', NULL)
), cells AS (
    SELECT file_name, line_no, line, unnest(fields) AS text, generate_subscripts(fields, 1) AS position FROM split_lines
), judged AS (
    SELECT *,
        CASE
            WHEN digits IS NULL THEN
                if(lower(text) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'), NULL, 'bad_boolean')
            WHEN NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
            WHEN regexp_extract(text, '[0-9]+(\.[0-9])?')::DOUBLE >= 10 ** digits - 0.5 THEN 'out_of_range'
        END AS reason
    FROM cells JOIN typed_columns USING (position)
    WHERE text IS NOT NULL
)
SELECT file_name, line_no, line, reason, column_name, text AS bad_value
FROM judged
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY position) = 1
UNION ALL
SELECT file_name, line_no, line, 'bad_shape', NULL, NULL FROM split_lines WHERE fields IS NULL
