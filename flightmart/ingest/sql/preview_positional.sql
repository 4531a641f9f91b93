WITH first_lines AS (
    SELECT file_name, line_no, [nullif(text, '') FOR text IN string_split(line, '|')] AS f
    FROM flight_lines
    WHERE line_no > 1
    ORDER BY file_name, line_no
    LIMIT 11
)
SELECT file_name, line_no,
    f[1] AS c1, f[2] AS c2, f[3] AS c3, f[4] AS c4, f[5] AS c5, f[6] AS c6, f[7] AS c7, f[8] AS c8,
    f[9] AS c9, f[10] AS c10, f[11] AS c11, f[12] AS c12, f[13] AS c13, f[14] AS c14, f[15] AS c15, f[16] AS c16,
    f[17] AS c17, f[18] AS c18, f[19] AS c19, f[20] AS c20, f[21] AS c21, f[22] AS c22, f[23] AS c23, f[24] AS c24,
    f[25] AS c25, f[26] AS c26, f[27] AS c27, f[28] AS c28, f[29] AS c29, f[30] AS c30, f[31] AS c31
FROM first_lines
ORDER BY file_name, line_no
