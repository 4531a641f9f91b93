-- uses: cleaned_flights of load_staging, dim_airline of load_staging, dim_airport of load_staging
WITH flights AS (
    SELECT *, airlinecode IN (SELECT airline FROM dim_airline_of_load_staging) AS known_airline,
        originairportcode IN (SELECT airport FROM dim_airport_of_load_staging)
            AND destairportcode IN (SELECT airport FROM dim_airport_of_load_staging) AS known_airports
    FROM cleaned_flights_of_load_staging
), metrics (metric, good, total, target_pct) AS (
    SELECT 'load_success', count(*), (SELECT count(*) FROM flight_lines WHERE line_no > 1), 95 FROM flights
    UNION ALL SELECT 'complete_records',
        count(transactionid || flightdate || airlinecode || originairportcode || destairportcode), count(*), 90
        FROM flights
    UNION ALL SELECT 'valid_dates', count(day), count(*), 98 FROM flights
    UNION ALL SELECT 'valid_times', count(dep_clock || arr_clock), count(*), 95 FROM flights
    UNION ALL SELECT 'valid_airlines', count(*) FILTER (known_airline), count(*), 100 FROM flights
    UNION ALL SELECT 'valid_airports', count(*) FILTER (known_airports), count(*), 100 FROM flights
)
SELECT metric, good, total, 100 * good / nullif(total, 0) AS pct, target_pct,
    (pct = 100 OR pct > target_pct) IS TRUE AS passed
FROM metrics
