-- uses: distance_segmentation
SELECT distancegroup, avg_delay
FROM distance_segmentation
ORDER BY avg_delay DESC NULLS FIRST, distancegroup NULLS FIRST
