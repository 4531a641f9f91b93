-- uses: cleaned_flights of flight_deliveries
-- Every delivery, cleaned like a staged flight.
SELECT * FROM cleaned_flights_of_flight_deliveries
