-- uses: dim_airline, dim_airport, delivered_airports, fact_flights of all_flights, dim_date of all_flights
WITH airlines AS (
    SELECT airline, airlinename FROM dim_airline
    UNION ALL
    SELECT airlinecode, arg_min(airline_name, receipt_id)
    FROM cleaned_deliveries SEMI JOIN new_deliveries USING (receipt_id)
    WHERE airline_name IS NOT NULL AND airlinecode NOT IN (SELECT airline FROM dim_airline)
    GROUP BY airlinecode
), airports AS (
    SELECT * FROM dim_airport
    UNION ALL
    SELECT airport, airportname, city, state
    FROM delivered_airports SEMI JOIN new_deliveries USING (receipt_id)
    WHERE airport NOT IN (SELECT airport FROM dim_airport)
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY receipt_id, is_origin DESC) = 1
)
SELECT transactionid, flightdate, deptime, arrtime, calendar.* EXCLUDE (date), airline, airlinename,
    origin.*, destination.*, depdelay, arrdelay, cancelled, distance, distancegroup, depdelaygt15, nextdayarr
FROM fact_flights_of_all_flights
JOIN airlines USING (airline)
JOIN airports AS origin (origairport, origairportname, origcity, origstate) USING (origairport)
JOIN airports AS destination (destairport, destairportname, destcity, deststate) USING (destairport)
JOIN dim_date_of_all_flights AS calendar ON calendar.date = flightdate
