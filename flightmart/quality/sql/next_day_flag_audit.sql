-- uses: zoned_flights of timed_flights
WITH arrivals AS (
    SELECT *,
        timezone(arr_zone, timezone('UTC', dep_utc + to_minutes(transactionid::INT)))::DATE > flightdate AS overnight
    FROM zoned_flights_of_timed_flights
    WHERE cancelled = 0
)
SELECT origairport, destairport, count(*) AS flights, count(*) FILTER (overnight) AS overnight_flights,
    count(*) FILTER (nextdayarr > overnight::INT) AS wrongly_flagged,
    count(*) FILTER (nextdayarr < overnight::INT) AS wrongly_unflagged
FROM arrivals
WHERE overnight IS NOT NULL
GROUP BY ALL
