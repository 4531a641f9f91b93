-- uses: fact_flights of tagged_lines
SELECT * REPLACE (split_part(transactionid, '@', 1) AS transactionid),
    regexp_replace(transactionid, '^[^@]*@', '') AS file_name
FROM fact_flights_of_tagged_lines
