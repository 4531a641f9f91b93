-- uses: first_deliveries
SELECT * FROM first_deliveries ANTI JOIN stg_flights USING (transactionid)
