-- uses: vw_flights
SELECT * FROM vw_flights
