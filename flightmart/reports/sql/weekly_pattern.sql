-- uses: vw_flights
SELECT isoyear(flightdate)::INT AS iso_year, weekofyear, isweekend, count(*) AS flights,
    100 * count(*) FILTER (depdelay > 15) / count(*) AS pct_delayed
FROM vw_flights
GROUP BY ALL
