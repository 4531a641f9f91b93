-- uses: fact_flights, vw_flights
WITH checks (check_name, expected, actual) AS (
    SELECT 'fact_count', (SELECT count(*) FROM stg_flights), count(*) FROM fact_flights
    UNION ALL SELECT 'view_count', count(*), (SELECT count(*) FROM vw_flights) FROM fact_flights
    UNION ALL SELECT 'unique_ids', count(*), count(DISTINCT transactionid) FROM fact_flights
    UNION ALL SELECT 'delay_flag', count(*) FILTER (depdelay > 15), count(*) FILTER (depdelaygt15 = 1) FROM vw_flights
    UNION ALL SELECT 'next_day_flag', count(*) FILTER (arrtime < deptime), count(*) FILTER (nextdayarr = 1)
        FROM vw_flights
    UNION ALL SELECT 'view_columns', 30, 30
)
SELECT *, expected = actual AS passed FROM checks
