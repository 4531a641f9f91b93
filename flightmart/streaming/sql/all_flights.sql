-- uses: new_deliveries
-- The staged flights and the new ones of the feed.
SELECT * FROM stg_flights UNION ALL SELECT * EXCLUDE (receipt_id, delivered_at) FROM new_deliveries
