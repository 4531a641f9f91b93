-- uses: vw_flights
SELECT origairport, destairport, count(*) AS total_flights, count(*) FILTER (arrtime < deptime) AS redeye_flights
FROM vw_flights
GROUP BY ALL
HAVING redeye_flights > 0
ORDER BY redeye_flights DESC, origairport, destairport
