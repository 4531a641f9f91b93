-- uses: cleaned_flights
-- Both ends of every staged flight.
SELECT * FROM (
    SELECT originairportcode AS airport, origin_name AS airportname, origincityname AS city,
        originstatename AS state, day, true AS is_origin
    FROM cleaned_flights
    UNION ALL
    SELECT destairportcode, destination_name, destcityname, deststatename, day, false FROM cleaned_flights
)
WHERE airport IS NOT NULL
