SELECT * FROM flight_deliveries
WHERE transactionid IS NOT NULL
QUALIFY receipt_id = max(receipt_id) OVER (PARTITION BY transactionid)
