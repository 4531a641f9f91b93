-- uses: cleaned_flights
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM cleaned_flights
