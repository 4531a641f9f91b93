-- uses: fact_flights
SELECT year(flightdate)::INT AS year, quarter(flightdate)::INT AS quarter, count(*) AS flights,
    min(flightdate) AS first_date, max(flightdate) AS last_date, count(*) FILTER (depdelay > 15) AS delayed_flights,
    sum(distance)::DECIMAL(20, 2) AS total_distance
FROM fact_flights
GROUP BY ALL
