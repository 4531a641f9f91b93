-- uses: fact_flights, flight_days
SELECT date, count(flightdate) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
    count(*) FILTER (depdelay > 15) AS delayed_flights
FROM flight_days LEFT JOIN fact_flights ON flightdate = date
GROUP BY date
