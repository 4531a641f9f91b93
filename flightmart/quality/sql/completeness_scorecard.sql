WITH filled AS (
    SELECT unnest(['transactionid', 'flightdate', 'airlinecode', 'distance', 'depdelay']) AS column_name,
        unnest([0, 1, 0, 5, 10]) AS limit_pct, count(*) AS total_rows,
        unnest([count(transactionid), count(flightdate), count(nullif(airlinecode, '')), count(nullif(distance, '')),
            count(depdelay)]) AS present
    FROM stg_flights
)
SELECT column_name, total_rows, total_rows - present AS missing, 100 * missing / greatest(total_rows, 1) AS missing_pct,
    limit_pct, missing = 0 OR missing_pct < limit_pct AS passed
FROM filled
