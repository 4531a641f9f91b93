-- uses: fact_flights, dim_airline, dim_airport
WITH checks (table_name, column_name, rule, violations) AS (
    SELECT 'fact_flights', unnest([
        {'name': 'transactionid', 'rule': 'unique', 'violations': count(*) - count(DISTINCT transactionid)},
        ('transactionid', 'not_null', count(*) - count(transactionid)),
        ('flightdate', 'not_null', count(*) - count(flightdate)),
        ('airline', 'not_null', count(*) - count(airline)),
        ('origairport', 'not_null', count(*) - count(origairport)),
        ('destairport', 'not_null', count(*) - count(destairport)),
        ('depdelaygt15', 'not_null', count(*) - count(depdelaygt15)),
        ('nextdayarr', 'not_null', count(*) - count(nextdayarr)),
        ('transactionid', 'max_length', count(*) FILTER (length(transactionid) > 50)),
        ('airline', 'max_length', count(*) FILTER (length(airline) > 10)),
        ('origairport', 'max_length', count(*) FILTER (length(origairport) > 10)),
        ('destairport', 'max_length', count(*) FILTER (length(destairport) > 10)),
        ('distancegroup', 'max_length', count(*) FILTER (length(distancegroup) > 20))
    ], recursive := true)
    FROM fact_flights
    UNION ALL
    SELECT 'dim_airline', unnest([
        {'name': 'airline', 'rule': 'unique', 'violations': count(*) - count(DISTINCT airline)},
        ('airline', 'not_null', count(*) - count(airline)),
        ('airlinename', 'not_null', count(*) - count(airlinename)),
        ('airline', 'max_length', count(*) FILTER (length(airline) > 10)),
        ('airlinename', 'max_length', count(*) FILTER (length(airlinename) > 100)),
        ('notes', 'max_length', count(*) FILTER (length(notes) > 500))
    ], recursive := true)
    FROM dim_airline
    UNION ALL
    SELECT 'dim_airport', unnest([
        {'name': 'airport', 'rule': 'unique', 'violations': count(*) - count(DISTINCT airport)},
        ('airport', 'not_null', count(*) - count(airport)),
        ('airportname', 'not_null', count(*) - count(airportname)),
        ('airport', 'max_length', count(*) FILTER (length(airport) > 10)),
        ('airportname', 'max_length', count(*) FILTER (length(airportname) > 200)),
        ('city', 'max_length', count(*) FILTER (length(city) > 100)),
        ('state', 'max_length', count(*) FILTER (length(state) > 50))
    ], recursive := true)
    FROM dim_airport
)
SELECT *, violations = 0 AS passed FROM checks
