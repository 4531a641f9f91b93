-- uses: fact_flights, dim_airline, dim_airport, dim_date
SELECT transactionid, flightdate, deptime, arrtime, calendar.* EXCLUDE (date), airline, airlinename,
    origin.*, destination.*, depdelay, arrdelay, cancelled, distance, distancegroup, depdelaygt15, nextdayarr
FROM fact_flights
JOIN dim_airline USING (airline)
JOIN dim_airport AS origin (origairport, origairportname, origcity, origstate) USING (origairport)
JOIN dim_airport AS destination (destairport, destairportname, destcity, deststate) USING (destairport)
JOIN dim_date AS calendar ON calendar.date = flightdate
