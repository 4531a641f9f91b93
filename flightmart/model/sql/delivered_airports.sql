-- uses: cleaned_deliveries
-- Both ends of every delivery.
SELECT * FROM (
    SELECT originairportcode AS airport, origin_name AS airportname, origincityname AS city,
        originstatename AS state, receipt_id, true AS is_origin
    FROM cleaned_deliveries
    UNION ALL
    SELECT destairportcode, destination_name, destcityname, deststatename, receipt_id, false FROM cleaned_deliveries
)
WHERE airport IS NOT NULL
