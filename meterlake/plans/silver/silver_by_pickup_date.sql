-- What the folder of each pickup date holds.
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       count(DISTINCT file_month) AS source_files
FROM trips
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL
