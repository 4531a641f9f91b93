-- Staging after a refresh with the deliveries before 2025-01-16, and the new flights of the later ones.
WITH early AS (
    SELECT * EXCLUDE (receipt_id, delivered_at) FROM flight_deliveries
    WHERE transactionid IS NOT NULL AND delivered_at < '2025-01-16'
    QUALIFY receipt_id = max(receipt_id) OVER (PARTITION BY transactionid)
), late AS (
    SELECT * EXCLUDE (receipt_id, delivered_at) FROM flight_deliveries
    WHERE transactionid IS NOT NULL AND delivered_at >= '2025-01-16'
    QUALIFY receipt_id = min(receipt_id) OVER (PARTITION BY transactionid)
), refreshed AS (
    FROM stg_flights ANTI JOIN early USING (transactionid) UNION ALL FROM early
)
FROM refreshed UNION ALL FROM late ANTI JOIN refreshed USING (transactionid)
