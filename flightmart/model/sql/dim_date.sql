-- uses: flight_days
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
    strftime(date, '%b') AS monthname, day(date)::INT AS dayofmonth, (isodow(date) % 7)::INT AS dayofweek,
    strftime(date, '%a') AS dayname, week(date)::INT AS weekofyear, (isodow(date) > 5)::INT AS isweekend
FROM flight_days
