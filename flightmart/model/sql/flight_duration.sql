-- uses: fact_flights
SELECT transactionid, flightdate, deptime, arrtime, nextdayarr,
    ((date_diff('minute', deptime::TIME, arrtime::TIME) + 1440) % 1440)::INT AS duration_minutes
FROM fact_flights
