-- uses: cleaned_deliveries
WITH receipts AS (
    SELECT *, delivered_at::DATE AS load_date, min(receipt_id) OVER (PARTITION BY transactionid) AS first_receipt
    FROM cleaned_deliveries
)
SELECT load_date, count(*) AS total_rows, count(*) - count(transactionid) AS missing_ids,
    count(transactionid) FILTER (receipt_id > first_receipt) AS repeated_ids, count(*) - count(day) AS bad_dates,
    count(*) FILTER (day < load_date - 1) AS late_rows, max(day) AS latest_flightdate
FROM receipts
GROUP BY load_date
