-- Traffic and revenue by month and service zone.
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, service_zone,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM trips
LEFT JOIN zones ON locationid = pulocationid
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL
