-- Traffic between each airport and each borough, in both directions.
WITH ends AS (
    SELECT *, 'from' AS direction, pulocationid AS this_end, dolocationid AS other_end FROM trips
    UNION ALL
    SELECT *, 'to', dolocationid, pulocationid FROM trips
)
SELECT airport.locationid, direction, other.borough AS other_borough, airport.zone,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       sum(airport_fee) FILTER (isfinite(airport_fee)) AS airport_fees
FROM ends
JOIN zones airport ON airport.locationid = this_end AND airport.service_zone = 'Airport Zone'
LEFT JOIN zones other ON other.locationid = other_end
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL
