-- Routes with at least one in 500 of all trips.
SELECT pulocationid, dolocationid, count(*) AS estimated_trips, sum(count(*)) OVER ()::BIGINT AS total_trips
FROM trips
WHERE trip_distance > 0 AND total_amount > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips * 500 >= total_trips
