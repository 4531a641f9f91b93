-- uses: flown_flights
SELECT hour(deptime::TIME)::INT AS dep_hour, count(*) AS flights,
    100 * count(*) FILTER (depdelay > 15) / count(*) AS pct_delayed, avg(depdelay) AS avg_delay
FROM flown_flights
GROUP BY ALL
