-- Rejected trips with their faults.
SELECT *,
       CASE WHEN trip_distance IS NULL THEN 'missing' WHEN trip_distance = 0 THEN 'zero'
            WHEN trip_distance < 0 THEN 'negative' END AS distance_fault,
       CASE WHEN total_amount IS NULL THEN 'missing' WHEN total_amount = 0 THEN 'zero'
            WHEN total_amount < 0 THEN 'negative' END AS amount_fault
FROM trips
WHERE (trip_distance > 0 AND total_amount > 0) IS NOT TRUE
