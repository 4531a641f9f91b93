SELECT transactionid, count(*) AS occurrences, count(DISTINCT flight) AS versions
FROM stg_flights AS flight
WHERE transactionid IS NOT NULL
GROUP BY transactionid
HAVING occurrences > 1
