-- uses: distance_segmentation
SELECT distancegroup, flights AS total_flights, cancellations AS cancelled,
    (((20000 * cancellations + flights) // (2 * flights))::INT * 0.01)::DECIMAL(5, 2) AS cancellation_rate
FROM distance_segmentation
ORDER BY cancellation_rate DESC, distancegroup NULLS FIRST
