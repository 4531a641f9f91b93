SELECT airlinename FROM stg_flights GROUP BY ALL ORDER BY airlinename NULLS LAST
