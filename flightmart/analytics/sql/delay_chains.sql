-- uses: cleaned_flights
WITH legs AS (
    SELECT DISTINCT tailnum, day, crsdeptime, originairportcode, destairportcode, depdelay, arrdelay
    FROM cleaned_flights
    WHERE cancelled IS NOT TRUE AND originairportcode IS NOT NULL AND destairportcode IS NOT NULL
        AND tailnum NOT IN ('', 'NOTAIL') AND day IS NOT NULL
        AND crsdeptime BETWEEN 0 AND 2359 AND crsdeptime % 100 < 60
), linked AS (
    SELECT *, row_number() OVER rotation AS leg,
        (originairportcode = lag(destairportcode) OVER rotation AND lag(arrdelay) OVER rotation > 15 AND depdelay > 15)
            IS TRUE AS continues
    FROM legs
    WINDOW rotation AS (
        PARTITION BY tailnum, day
        ORDER BY crsdeptime, originairportcode, destairportcode, depdelay NULLS FIRST, arrdelay NULLS FIRST)
), chained AS (
    SELECT *, max(leg) FILTER (NOT continues) OVER (PARTITION BY tailnum, day ORDER BY leg) AS start FROM linked
)
SELECT tailnum, day AS flightdate, start::INT AS first_leg, arg_min(originairportcode, leg) AS root_airport,
    count(*)::INT AS legs, (sum(depdelay) FILTER (continues))::BIGINT AS later_delay_minutes
FROM chained
GROUP BY tailnum, day, start
HAVING count(*) > 1
