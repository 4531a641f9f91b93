-- uses: landed_facts
WITH units AS (
    SELECT file_name, count(*) AS row_count, min(flightdate) AS min_date, max(flightdate) AS max_date
    FROM landed_facts
    GROUP BY ALL
), covered AS (
    SELECT file_name, unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS day FROM units
), depths AS (
    SELECT file_name, count(*) OVER (PARTITION BY day) AS depth FROM covered
)
SELECT *,
    (SELECT count(*) FROM units AS other
        WHERE other.file_name <> own.file_name AND other.min_date <= own.max_date AND other.max_date >= own.min_date
    ) AS overlap_count,
    (SELECT coalesce(max(depth), 0) FROM depths WHERE depths.file_name = own.file_name) AS max_depth
FROM units AS own
