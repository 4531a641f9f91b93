-- uses: cleaned_deliveries
WITH cells AS (
    SELECT delivered_at::DATE AS load_date, unnest([
        {'name': 'transactionid', 'text': transactionid::VARCHAR, 'lost': false, 'outlier': false},
        ('flightdate', flightdate::VARCHAR, day IS NULL, false),
        ('airlinecode', airlinecode, false, false),
        ('originairportcode', originairportcode, false, false),
        ('destairportcode', destairportcode, false, false),
        ('deptime', deptime::VARCHAR, dep_clock IS NULL, false),
        ('arrtime', arrtime::VARCHAR, arr_clock IS NULL, false),
        ('depdelay', depdelay::VARCHAR, false, depdelay NOT BETWEEN -60 AND 500),
        ('arrdelay', arrdelay::VARCHAR, false, arrdelay NOT BETWEEN -60 AND 500),
        ('cancelled', cancelled::VARCHAR, false, false),
        ('distance', distance, miles IS NULL, miles > 5000)
    ], recursive := true)
    FROM cleaned_deliveries
), verdicts AS (
    SELECT load_date, name AS column_name, count(*) AS total_rows, count(*) - count(nullif(text, '')) AS missing,
        count(*) FILTER (text <> '' AND lost) AS invalid, count(*) FILTER (outlier) AS outliers,
        20 * missing < total_rows AND 50 * invalid < total_rows AND 100 * outliers < total_rows AS column_passed
    FROM cells
    GROUP BY load_date, name
)
SELECT *, load_date IN (SELECT load_date FROM verdicts WHERE NOT column_passed) AS load_held FROM verdicts
