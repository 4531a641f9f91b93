-- uses: vw_flights
SELECT format('{} → {}', origairportname, destairportname) AS route, count(*) AS flights
FROM vw_flights
GROUP BY ALL
ORDER BY flights DESC, route NULLS LAST
LIMIT 10
