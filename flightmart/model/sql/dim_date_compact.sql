-- uses: dim_date
SELECT date AS date_key, year, quarter, month, strftime(date, '%A') AS day_of_week, isweekend AS is_weekend
FROM dim_date
