-- Takings and miles per occupied hour.
SELECT pulocationid, isodow(tpep_pickup_datetime) >= 6 AS weekend,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       count(*) AS trip_count, sum(minutes / 60) AS occupied_hours,
       sum(total_amount) / sum(minutes / 60) AS amount_per_hour,
       sum(trip_distance) / sum(minutes / 60) AS miles_per_hour
FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes FROM trips)
WHERE trip_distance > 0 AND total_amount > 0 AND isfinite(total_amount)
  AND isfinite(trip_distance) AND trip_distance <= 100 AND minutes BETWEEN 1 AND 180
GROUP BY ALL
