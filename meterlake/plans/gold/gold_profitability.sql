-- Takings per trip and per mile by pickup borough.
SELECT borough, count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       avg(total_amount) FILTER (measured) AS amount_per_trip,
       sum(total_amount) FILTER (measured) / sum(trip_distance) FILTER (measured) AS amount_per_mile
FROM (SELECT *, isfinite(total_amount) AND isfinite(trip_distance) AS measured FROM trips)
LEFT JOIN zones ON locationid = pulocationid
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL
