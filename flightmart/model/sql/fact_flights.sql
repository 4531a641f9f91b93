-- uses: cleaned_flights
SELECT transactionid::VARCHAR AS transactionid, day AS flightdate, airlinecode AS airline,
    originairportcode AS origairport, destairportcode AS destairport,
    dep_clock AS deptime, TRY_CAST(depdelay AS DECIMAL(10, 2)) AS depdelay,
    arr_clock AS arrtime, TRY_CAST(arrdelay AS DECIMAL(10, 2)) AS arrdelay,
    (cancelled IS TRUE)::INT AS cancelled, miles AS distance, bin AS distancegroup,
    (depdelay > 15 IS TRUE)::INT AS depdelaygt15, (arr_clock < dep_clock IS TRUE)::INT AS nextdayarr
FROM cleaned_flights
WHERE transactionid IS NOT NULL
