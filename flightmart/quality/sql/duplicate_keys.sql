SELECT transactionid, count(*) AS occurrences FROM stg_flights GROUP BY ALL HAVING occurrences >= 2
