-- uses: flown_flights
SELECT year, 'Q' || quarter AS quarter_name, count(*) AS flights,
    100 * count(*) FILTER (depdelay > 15) / count(*) AS pct_delayed
FROM flown_flights
GROUP BY ALL
ORDER BY year, quarter_name
