-- uses: vw_flights
SELECT distancegroup, count(*) AS flights, avg(distance) AS avg_distance
FROM vw_flights
GROUP BY ALL
ORDER BY avg_distance NULLS LAST, distancegroup NULLS FIRST
