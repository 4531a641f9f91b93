-- uses: zoned_flights
SELECT transactionid, origairport, destairport, dep_local, arr_local, dep_utc, arr_utc FROM zoned_flights
