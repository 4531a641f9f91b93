-- uses: scd2_airline_history, scd2_airport_history, cleaned_deliveries
WITH started AS (
    SELECT 'airline' AS dimension, airline AS code, valid_from AS observed, [airlinename, notes, NULL, NULL] AS value
    FROM scd2_airline_history
    UNION ALL
    SELECT 'airport', airport, valid_from, [airportname, NULL, city, state] FROM scd2_airport_history
), mentions (dimension, code, observed, value) AS (
    SELECT 'airline', airlinecode, delivered_at::DATE, [airline_name, airline_notes, NULL, NULL]
    FROM cleaned_deliveries WHERE airline_name IS NOT NULL
    UNION ALL
    SELECT 'airport', originairportcode, delivered_at::DATE, [origin_name, NULL, origincityname, originstatename]
    FROM cleaned_deliveries
    UNION ALL
    SELECT 'airport', destairportcode, delivered_at::DATE, [destination_name, NULL, destcityname, deststatename]
    FROM cleaned_deliveries AS this
    WHERE NOT EXISTS (FROM stg_flights WHERE originairportcode = this.destairportcode) AND NOT EXISTS (
        FROM flight_deliveries
        WHERE originairportcode = this.destairportcode AND delivered_at::DATE <= this.delivered_at::DATE)
), daily AS (
    SELECT dimension, code, observed, value FROM mentions AS this
    WHERE code IS NOT NULL AND NOT EXISTS (
        FROM started WHERE dimension = this.dimension AND code = this.code AND observed >= this.observed)
    GROUP BY dimension, code, observed, value
    QUALIFY row_number() OVER (PARTITION BY dimension, code, observed ORDER BY count(*) DESC,
        value[1] NULLS FIRST, value[2] NULLS FIRST, value[3] NULLS FIRST, value[4] NULLS FIRST) = 1
), changes AS (
    SELECT * FROM (FROM started UNION ALL FROM daily)
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY dimension, code ORDER BY observed)
)
SELECT dimension, code, (row_number() OVER versions)::INT AS version,
    value[1] AS name, value[2] AS notes, value[3] AS city, value[4] AS state,
    observed AS valid_from, lead(observed) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY dimension, code ORDER BY observed)
