WITH flown AS (
    SELECT * FROM stg_flights WHERE cancelled IS NOT TRUE
), sums AS (
    SELECT airlinecode, unnest(['departure', 'takeoff', 'landing', 'arrival']) AS rule,
        unnest([deptime, wheelsoff, arrtime, arrtime])::BIGINT AS later,
        unnest([crsdeptime, deptime, wheelson, crsarrtime])::BIGINT AS earlier,
        unnest([depdelay, taxiout, taxiin, arrdelay]) AS minutes
    FROM flown
), judged AS (
    SELECT airlinecode, rule,
        CASE WHEN later BETWEEN 0 AND 2359 AND later % 100 < 60 AND earlier BETWEEN 0 AND 2359 AND earlier % 100 < 60
            THEN ((later // 100 - earlier // 100) * 60 + later % 100 - earlier % 100 - minutes) % 1440 <> 0
            END AS broken
    FROM sums
    UNION ALL
    SELECT airlinecode, 'elapsed', actualelapsedtime::BIGINT - crselapsedtime <> arrdelay::BIGINT - depdelay FROM flown
)
SELECT airlinecode AS airline, rule, count(*) AS flights, count(broken) AS checked,
    count(*) FILTER (broken) AS violations, 100 * violations / nullif(checked, 0) AS violation_pct
FROM judged
GROUP BY 1, 2
