-- uses: dim_airline, cleaned_deliveries
WITH updates AS (
    SELECT airlinecode AS airline, airline_name AS airlinename, airline_notes AS notes
    FROM cleaned_deliveries
    WHERE airlinecode IS NOT NULL AND airline_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airlinecode ORDER BY receipt_id DESC) = 1
), stored AS (
    SELECT airline, list((airlinename, notes)) AS versions FROM dim_airline GROUP BY airline
)
SELECT updates.*,
    CASE WHEN versions IS NULL THEN 'inserted'
        WHEN versions IS NOT DISTINCT FROM [(airlinename, notes)] THEN 'unchanged' ELSE 'updated' END AS action
FROM updates LEFT JOIN stored USING (airline)
UNION ALL
SELECT *, 'unchanged' FROM dim_airline WHERE airline NOT IN (SELECT airline FROM updates)
