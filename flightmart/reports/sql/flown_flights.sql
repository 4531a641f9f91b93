-- uses: vw_flights
SELECT * FROM vw_flights WHERE cancelled = 0
