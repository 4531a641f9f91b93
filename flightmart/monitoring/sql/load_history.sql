-- uses: named_loads
SELECT * EXCLUDE (file_bytes, target)
FROM named_loads
WHERE target = 'stg_flights' AND loaded_at BETWEEN '2025-01-31 11:00:00' AND '2025-01-31 12:00:00'
