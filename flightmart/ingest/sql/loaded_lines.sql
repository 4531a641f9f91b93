-- uses: split_lines, load_rejects
-- The typed row of each accepted line, with the file it came from.
WITH accepted AS (
    SELECT file_name, fields AS text,
        [round(TRY_CAST(regexp_extract(field, '[+-]?[0-9]+(\.[0-9])?') AS DOUBLE)) FOR field IN fields] AS number,
        [lower(field) IN ('true', 't', 'yes', 'y', '1') FOR field IN fields] AS truth
    FROM split_lines ANTI JOIN load_rejects USING (file_name, line_no)
)
SELECT number[1]::BIGINT AS transactionid, number[2]::INT AS flightdate, text[3] AS airlinecode, text[4] AS airlinename,
    text[5] AS tailnum, number[6]::INT AS flightnum, text[7] AS originairportcode, text[8] AS origairportname,
    text[9] AS origincityname, text[10] AS originstate, text[11] AS originstatename, text[12] AS destairportcode,
    text[13] AS destairportname, text[14] AS destcityname, text[15] AS deststate, text[16] AS deststatename,
    number[17]::INT AS crsdeptime, number[18]::INT AS deptime, number[19]::INT AS depdelay, number[20]::INT AS taxiout,
    number[21]::INT AS wheelsoff, number[22]::INT AS wheelson, number[23]::INT AS taxiin, number[24]::INT AS crsarrtime,
    number[25]::INT AS arrtime, number[26]::INT AS arrdelay, number[27]::INT AS crselapsedtime,
    number[28]::INT AS actualelapsedtime, truth[29] AS cancelled, truth[30] AS diverted, text[31] AS distance, file_name
FROM accepted
