-- Traffic and revenue by payment method.
SELECT coalesce(description, 'Unknown') AS payment_method,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_amount,
       count(*) / sum(count(*)) OVER () AS trip_share
FROM trips
LEFT JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY payment_method
