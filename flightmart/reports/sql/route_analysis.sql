-- uses: vw_flights
SELECT format('{} → {}', origairport, destairport) AS route, format('{}, {}', origcity, origstate) AS origin,
    format('{}, {}', destcity, deststate) AS destination,
    count(*) AS frequency, avg(distance) AS avg_distance, count(*) FILTER (cancelled = 1) AS cancellations
FROM vw_flights
GROUP BY ALL
ORDER BY frequency DESC, route, origin NULLS FIRST, destination NULLS FIRST
