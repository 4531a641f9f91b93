-- uses: duplicate_keys, impossible_values
SELECT count(*) AS total_rows, count(*) - count(transactionid) AS missing_transactionid,
    count(*) - count(flightdate) AS missing_flightdate, count(*) - count(nullif(distance, '')) AS missing_distance,
    (SELECT count(*) FROM duplicate_keys) AS duplicate_ids, (SELECT count(*) FROM impossible_values) AS impossible_rows,
    count(DISTINCT airlinename) AS airline_names, count(*) FILTER (cancelled) AS cancelled_true,
    count(*) FILTER (NOT cancelled) AS cancelled_false, count(*) - count(cancelled) AS cancelled_null
FROM stg_flights
