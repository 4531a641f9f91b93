-- uses: fact_flights
-- The facts with their zones, local times and UTC times. DuckDB takes the later of two repeated
-- times, so the offset of the day before is tried first and kept if it gives the same local time.
WITH zones AS (
    SELECT * FROM airport_zones
    WHERE tz_name IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
        OR tz_name IN ('UTC', 'GMT', 'EST', 'MST', 'HST')
), local_times AS (
    SELECT fact_flights.*, origin.tz_name AS dep_zone, destination.tz_name AS arr_zone,
        flightdate + deptime::TIME AS dep_local, flightdate + nextdayarr + arrtime::TIME AS arr_local,
        timezone(dep_zone, dep_local - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS dep_early,
        timezone(arr_zone, arr_local - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS arr_early
    FROM fact_flights
    LEFT JOIN zones AS origin ON origin.airport = origairport
    LEFT JOIN zones AS destination ON destination.airport = destairport
)
SELECT *,
    timezone('UTC', if(timezone(dep_zone, dep_early) = dep_local, dep_early, timezone(dep_zone, dep_local))) AS dep_utc,
    timezone('UTC', if(timezone(arr_zone, arr_early) = arr_local, arr_early, timezone(arr_zone, arr_local))) AS arr_utc
FROM local_times
