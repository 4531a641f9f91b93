-- uses: cleaned_flights
WITH legs AS (
    SELECT *, (day - DATE '2000-01-01') * 1440 + crsdeptime // 100 * 60 + crsdeptime % 100 AS leaves,
        (day - DATE '2000-01-01' + (crsarrtime < crsdeptime)::INT) * 1440
            + crsarrtime // 100 * 60 + crsarrtime % 100 AS lands
    FROM cleaned_flights
    WHERE transactionid IS NOT NULL AND day IS NOT NULL AND crsdeptime BETWEEN 0 AND 2359 AND crsdeptime % 100 < 60
        AND crsarrtime BETWEEN 0 AND 2359 AND crsarrtime % 100 < 60
), pairs AS (
    SELECT inbound.destairportcode AS airport, inbound.airlinecode AS airline, year(inbound.day)::INT AS year,
        (inbound.cancelled OR inbound.diverted OR onward.cancelled) IS TRUE AS broken,
        onward.leaves - inbound.lands + coalesce(onward.depdelay, 0) - coalesce(inbound.arrdelay, 0) AS minutes_left
    FROM legs AS inbound JOIN legs AS onward
        ON onward.airlinecode = inbound.airlinecode AND onward.originairportcode = inbound.destairportcode
    WHERE onward.leaves - inbound.lands BETWEEN 30 AND 180 AND onward.destairportcode <> inbound.originairportcode
)
SELECT airport, airline, year, count(*) AS connections, count(*) FILTER (broken) AS disrupted,
    count(*) FILTER (NOT broken AND minutes_left < 30) AS missed
FROM pairs
GROUP BY ALL
