-- uses: dim_airport, delivered_airports
WITH updates AS (
    SELECT airport, airportname, city, state
    FROM delivered_airports
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY is_origin DESC, receipt_id DESC) = 1
), stored AS (
    SELECT airport, list((airportname, city, state)) AS versions FROM dim_airport GROUP BY airport
)
SELECT updates.*,
    CASE WHEN versions IS NULL THEN 'inserted'
        WHEN versions IS NOT DISTINCT FROM [(airportname, city, state)] THEN 'unchanged' ELSE 'updated' END AS action
FROM updates LEFT JOIN stored USING (airport)
UNION ALL
SELECT *, 'unchanged' FROM dim_airport WHERE airport NOT IN (SELECT airport FROM updates)
