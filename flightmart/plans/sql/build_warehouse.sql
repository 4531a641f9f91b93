-- uses: vw_flights of load_staging
SELECT * FROM vw_flights_of_load_staging
