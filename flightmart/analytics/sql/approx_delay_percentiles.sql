-- uses: fact_flights
WITH delays AS (
    UNPIVOT (SELECT airline, flightdate, depdelay, arrdelay FROM fact_flights WHERE cancelled = 0)
    ON depdelay, arrdelay INTO NAME measure VALUE minutes
)
SELECT airline, year(flightdate)::INT AS year, measure, count(*) AS flights,
    list_sort(list(minutes))[(50 * count(*) + 99) // 100] AS p50,
    list_sort(list(minutes))[(90 * count(*) + 99) // 100] AS p90,
    list_sort(list(minutes))[(99 * count(*) + 99) // 100] AS p99
FROM delays
WHERE airline IS NOT NULL AND flightdate IS NOT NULL
GROUP BY 1, 2, 3
