-- uses: zoned_flights of refreshed_then_streamed
SELECT * EXCLUDE (dep_zone, arr_zone, dep_local, arr_local, dep_early, arr_early, dep_utc, arr_utc),
    date_diff('minute', DATE '2000-01-01' + deptime::TIME, DATE '2000-01-01' + nextdayarr + arrtime::TIME)::INT
        AS duration_minutes,
    dep_utc, arr_utc
FROM zoned_flights_of_refreshed_then_streamed
