-- uses: newest_deliveries
-- Staging after a full refresh.
SELECT * FROM stg_flights ANTI JOIN newest_deliveries USING (transactionid)
UNION ALL
SELECT * EXCLUDE (receipt_id, delivered_at) FROM newest_deliveries
