-- uses: cleaned_flights
SELECT distance AS raw_distance, count(*) AS row_count, miles AS distance, bin AS distancegroup
FROM cleaned_flights
GROUP BY 1, 3, 4
