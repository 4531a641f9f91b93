-- uses: fact_flights, full_refresh
SELECT *, if(flightdate < DATE '2020-02-01', 'archive', 'live') AS store,
    if(action = 'kept', flightdate < DATE '2020-01-01',
        transactionid IN (SELECT transactionid FROM fact_flights WHERE flightdate < DATE '2020-01-01')
    ) IS TRUE AS was_archived
FROM full_refresh
