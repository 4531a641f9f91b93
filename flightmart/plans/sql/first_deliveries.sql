SELECT * FROM flight_deliveries
WHERE transactionid IS NOT NULL
QUALIFY receipt_id = min(receipt_id) OVER (PARTITION BY transactionid)
