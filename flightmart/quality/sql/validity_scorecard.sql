-- uses: cleaned_flights
WITH rules AS (
    SELECT unnest(['flightdate', 'deptime', 'arrtime', 'depdelay', 'arrdelay', 'distance', 'cancelled']) AS column_name,
        unnest([count(flightdate), count(deptime), count(arrtime), count(depdelay), count(arrdelay), count(distance),
            count(*)]) AS checked,
        unnest([
            count(*) FILTER (day BETWEEN '2018-01-01' AND '2024-12-31'),
            count(dep_clock),
            count(arr_clock),
            count(*) FILTER (depdelay BETWEEN -60 AND 500),
            count(*) FILTER (arrdelay BETWEEN -60 AND 500),
            count(*) FILTER (distance NOT LIKE '%-%' AND miles <= 5000),
            count(cancelled)
        ]) AS valid
    FROM cleaned_flights
)
SELECT column_name, checked, checked - valid AS violations, 100 * violations / nullif(checked, 0) AS violation_pct
FROM rules
