-- uses: cleaned_flights
SELECT airlinecode AS airline, airline_name AS airlinename, airline_notes AS notes
FROM cleaned_flights
WHERE airlinecode IS NOT NULL AND airline_name IS NOT NULL
GROUP BY ALL
