-- uses: fact_flights
SELECT max(flightdate) AS latest_flightdate, (DATE '2025-02-01' - max(flightdate))::INT AS age_days FROM fact_flights
