-- uses: airport_mentions
WITH dated AS (
    SELECT * FROM airport_mentions WHERE day IS NOT NULL QUALIFY is_origin = max(is_origin) OVER (PARTITION BY airport)
), daily AS (
    SELECT airport, day, airportname, city, state
    FROM dated
    GROUP BY airport, day, airportname, city, state
    QUALIFY row_number() OVER (
        PARTITION BY airport, day
        ORDER BY count(*) DESC, airportname NULLS FIRST, city NULLS FIRST, state NULLS FIRST) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY [airportname, city, state]
        IS DISTINCT FROM lag([airportname, city, state]) OVER (PARTITION BY airport ORDER BY day)
)
SELECT airport, (row_number() OVER versions)::INT AS version, airportname, city, state,
    day AS valid_from, lead(day) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY airport ORDER BY day)
