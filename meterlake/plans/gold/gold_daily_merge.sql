-- The daily zone mart, computed from all files at once.
SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trip_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue, max(file_month) AS last_file
FROM trips
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL
