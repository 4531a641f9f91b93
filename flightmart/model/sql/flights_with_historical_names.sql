-- uses: fact_flights, scd2_airline_history, scd2_airport_history
SELECT transactionid, flightdate, flight.airline, airlinename, carrier.version AS airline_version,
    origairport, origin.airportname AS origairportname, destairport, destination.airportname AS destairportname
FROM fact_flights AS flight
LEFT JOIN scd2_airline_history AS carrier ON carrier.airline = flight.airline
    AND flightdate >= carrier.valid_from AND flightdate < coalesce(carrier.valid_to, 'infinity')
LEFT JOIN scd2_airport_history AS origin ON origin.airport = origairport
    AND flightdate >= origin.valid_from AND flightdate < coalesce(origin.valid_to, 'infinity')
LEFT JOIN scd2_airport_history AS destination ON destination.airport = destairport
    AND flightdate >= destination.valid_from AND flightdate < coalesce(destination.valid_to, 'infinity')
