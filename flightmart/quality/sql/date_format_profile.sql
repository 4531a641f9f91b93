-- uses: cleaned_flights
SELECT flightdate, count(*) AS row_count, day AS parsed_date FROM cleaned_flights GROUP BY ALL
