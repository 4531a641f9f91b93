-- Every staged flight with its values converted and its names cleaned.
WITH numbers AS (
    SELECT *, regexp_replace(distance, '[^0-9.]', '', 'g') AS miles FROM stg_flights
), rounded AS (
    SELECT *,
        CASE WHEN regexp_full_match(miles, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN
            '0' || ltrim(split_part(miles, '.', 1), '0') || '.' || rpad(left(split_part(miles, '.', 2), 3), 3, '0')
        END AS number,
        TRY_CAST(split_part(number, '.', 1) AS HUGEINT) + (split_part(number, '.', 2) >= '500')::INT AS whole
    FROM numbers
)
SELECT * EXCLUDE (miles, number, whole),
    CASE WHEN flightdate BETWEEN 10000000 AND 99999999
        THEN try_strptime(flightdate::VARCHAR, '%Y%m%d')::DATE END AS day,
    CASE WHEN deptime BETWEEN 0 AND 2359 AND deptime % 100 < 60
        THEN printf('%02d:%02d:00', deptime // 100, deptime % 100) END AS dep_clock,
    CASE WHEN arrtime BETWEEN 0 AND 2359 AND arrtime % 100 < 60
        THEN printf('%02d:%02d:00', arrtime // 100, arrtime % 100) END AS arr_clock,
    CASE WHEN TRY_CAST(number AS DECIMAL(18, 3)) < 99999999.995 THEN TRY_CAST(number AS DECIMAL(10, 2)) END AS miles,
    CASE
        WHEN whole <= 100 THEN '0-100 miles'
        WHEN whole <= 3000 THEN ((whole - 1) // 100 * 100 + 1) || '-' || ((whole + 99) // 100 * 100) || ' miles'
        WHEN length(whole::VARCHAR) <= 38 THEN '3000+ miles'
    END AS bin,
    trim(regexp_replace(regexp_replace(airlinename, '(?s):[[:space:]]*[A-Z0-9].*', ''),
        '[[:space:]]*\([^)]*\)[[:space:]]*', '', 'g'), ' ') AS airline_name,
    regexp_extract_all(airlinename, '\(([^)]*)\)', 1)[1] AS airline_notes,
    trim(regexp_replace(origairportname, '^[^:]+:[[:space:]]*', ''), ' ') AS origin_name,
    trim(regexp_replace(destairportname, '^[^:]+:[[:space:]]*', ''), ' ') AS destination_name
FROM rounded
