-- uses: fact_flights
WITH movements AS (
    SELECT origairport AS airport, flightdate + deptime::TIME AS moment FROM fact_flights WHERE cancelled = 0
    UNION ALL
    SELECT destairport, flightdate + nextdayarr + arrtime::TIME FROM fact_flights WHERE cancelled = 0
), slots AS (
    SELECT airport, date_trunc('hour', moment) AS slot, count(*) AS moves
    FROM movements
    WHERE airport IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT airport, year(slot)::INT AS year, sum(moves)::BIGINT AS movements, count(*) AS active_hours,
    first(slot ORDER BY moves DESC, slot)::DATE AS peak_date,
    hour(first(slot ORDER BY moves DESC, slot))::INT AS peak_hour, max(moves) AS peak_movements
FROM slots
GROUP BY ALL
