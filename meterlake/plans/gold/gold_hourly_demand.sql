-- Each zone's trips over the hours of the week.
SELECT pulocationid, isodow(tpep_pickup_datetime)::INT AS pickup_weekday,
       hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trip_count,
       avg(passenger_count) FILTER (isfinite(passenger_count)) AS avg_passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share
FROM trips
WHERE trip_distance > 0 AND total_amount > 0 AND tpep_pickup_datetime IS NOT NULL
GROUP BY pulocationid, pickup_weekday, pickup_hour
