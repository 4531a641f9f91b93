-- uses: cleaned_flights
SELECT 'airlinename' AS column_name, airlinename AS raw_name, count(*) AS row_count, airline_name AS cleaned_name,
    airline_notes AS notes
FROM cleaned_flights GROUP BY ALL
UNION ALL
SELECT 'origairportname', origairportname, count(*), origin_name, NULL FROM cleaned_flights GROUP BY ALL
UNION ALL
SELECT 'destairportname', destairportname, count(*), destination_name, NULL FROM cleaned_flights GROUP BY ALL
