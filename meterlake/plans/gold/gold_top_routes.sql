-- The ten busiest routes out of each borough in each month.
WITH routes AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, pulocationid, dolocationid,
           count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
    FROM trips
    WHERE trip_distance > 0 AND total_amount > 0
      AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_month, pickup.borough,
       row_number() OVER (
           PARTITION BY pickup_month, pickup.borough ORDER BY trip_count DESC, pulocationid, dolocationid
       )::INT AS place,
       pulocationid, dolocationid, pickup.zone AS pickup_zone, dropoff.zone AS dropoff_zone, trip_count, revenue
FROM routes
LEFT JOIN zones pickup ON pickup.locationid = pulocationid
LEFT JOIN zones dropoff ON dropoff.locationid = dolocationid
QUALIFY place <= 10
