-- uses: vw_flights
SELECT airlinename, distancegroup, if(regexp_extract(distancegroup, '[0-9]+')::INT < 1500, 'short', 'long') AS haul,
    count(*) AS flights, 100 * count(*) / sum(count(*)) OVER (PARTITION BY airlinename) AS pct_of_airline
FROM vw_flights
WHERE distancegroup IS NOT NULL
GROUP BY airlinename, distancegroup
