-- Trips with a positive distance and bill.
SELECT *
FROM trips
WHERE trip_distance > 0 AND total_amount > 0
