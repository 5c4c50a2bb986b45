-- Tips of card payers by borough and hour.
SELECT borough, hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trip_count,
       avg((tip_amount > 0)::INT) AS tipped_share, sum(tip_amount) / sum(fare_amount) AS tip_rate,
       list_sort(list(tip_amount / fare_amount))[(count(*) + 1) // 2] AS median_rate
FROM trips
LEFT JOIN zones ON locationid = pulocationid
WHERE trip_distance > 0 AND total_amount > 0 AND payment_type = 1 AND tpep_pickup_datetime IS NOT NULL
  AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY borough, pickup_hour
