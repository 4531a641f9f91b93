-- uses: fact_flights
SELECT *, if(flightdate < DATE '2020-02-01', 'archive', 'live') AS store FROM fact_flights
