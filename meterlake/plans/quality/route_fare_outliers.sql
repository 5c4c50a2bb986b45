-- Trips billed far above their route's upper quartile.
WITH kept AS (
    SELECT * FROM trips WHERE trip_distance > 0 AND total_amount > 0 AND isfinite(total_amount)
), routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list_sort(list(total_amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(total_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM kept
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 10
)
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, total_amount, route_trips, q1, q3
FROM kept JOIN routes USING (pulocationid, dolocationid)
WHERE total_amount - (q3 + 3 * (q3 - q1)) > 0.005
