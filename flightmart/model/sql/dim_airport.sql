-- uses: airport_mentions
SELECT DISTINCT airport, airportname, city, state
FROM airport_mentions
WHERE is_origin OR airport NOT IN (SELECT airport FROM airport_mentions WHERE is_origin)
