-- uses: cleaned_flights
WITH daily AS (
    SELECT airlinecode AS airline, day, airline_name, airline_notes
    FROM cleaned_flights
    WHERE airlinecode IS NOT NULL AND airline_name IS NOT NULL AND day IS NOT NULL
    GROUP BY airlinecode, day, airline_name, airline_notes
    QUALIFY row_number() OVER (
        PARTITION BY airlinecode, day ORDER BY count(*) DESC, airline_name, airline_notes NULLS FIRST) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY [airline_name, airline_notes]
        IS DISTINCT FROM lag([airline_name, airline_notes]) OVER (PARTITION BY airline ORDER BY day)
)
SELECT airline, (row_number() OVER versions)::INT AS version, airline_name AS airlinename, airline_notes AS notes,
    day AS valid_from, lead(day) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY airline ORDER BY day)
