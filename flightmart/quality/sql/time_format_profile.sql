WITH clocks AS (
    SELECT unnest(['deptime', 'arrtime', 'crsdeptime', 'crsarrtime']) AS column_name,
        unnest([deptime, arrtime, crsdeptime, crsarrtime]) AS raw_value
    FROM stg_flights
)
SELECT column_name, raw_value, count(*) AS row_count,
    CASE WHEN raw_value BETWEEN 0 AND 2359 AND raw_value % 100 < 60
        THEN printf('%02d:%02d:00', raw_value // 100, raw_value % 100) END AS parsed_time
FROM clocks
GROUP BY column_name, raw_value
