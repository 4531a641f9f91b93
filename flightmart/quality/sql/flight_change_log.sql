-- uses: cleaned_flights, cleaned_deliveries
WITH versions AS (
    SELECT receipt_id, delivered_at, transactionid::VARCHAR AS transactionid, [
        day::VARCHAR, airlinecode, originairportcode, destairportcode,
        dep_clock, TRY_CAST(depdelay AS DECIMAL(10, 2))::VARCHAR,
        arr_clock, TRY_CAST(arrdelay AS DECIMAL(10, 2))::VARCHAR,
        if(cancelled, '1', '0'), miles::VARCHAR, bin, if(depdelay > 15, '1', '0'), if(arr_clock < dep_clock, '1', '0')
    ] AS texts
    FROM (FROM cleaned_deliveries UNION ALL BY NAME FROM cleaned_flights)
    WHERE transactionid IS NOT NULL
), delivered AS (
    SELECT *, lag(receipt_id) OVER (PARTITION BY transactionid ORDER BY receipt_id) AS previous
    FROM versions WHERE receipt_id IS NOT NULL
), compared AS (
    SELECT delivered.receipt_id, delivered.delivered_at, transactionid,
        unnest(['flightdate', 'airline', 'origairport', 'destairport', 'deptime', 'depdelay', 'arrtime', 'arrdelay',
            'cancelled', 'distance', 'distancegroup', 'depdelaygt15', 'nextdayarr']) AS column_name,
        unnest(versions.texts) AS old_value, unnest(delivered.texts) AS new_value
    FROM delivered JOIN versions USING (transactionid)
    WHERE versions.receipt_id IS NOT DISTINCT FROM previous
)
SELECT DISTINCT * FROM compared WHERE old_value IS DISTINCT FROM new_value
