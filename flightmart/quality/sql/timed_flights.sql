-- Staged flights whose id column carries their gate-to-gate minutes through the conversion to facts.
SELECT * REPLACE (actualelapsedtime AS transactionid) FROM stg_flights AS flight WHERE flight.transactionid IS NOT NULL
