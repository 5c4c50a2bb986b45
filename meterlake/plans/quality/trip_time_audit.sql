-- Rows by how their pickup fits their file, and by kind of duration.
WITH measured AS (
    SELECT *, date_diff('month', date_trunc('month', tpep_pickup_datetime), file_month) AS months_late,
           epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes
    FROM trips
)
SELECT file_month, vendorid,
       CASE WHEN months_late IS NULL THEN 'missing' WHEN months_late = 0 THEN 'on_time'
            WHEN months_late BETWEEN 1 AND 12 THEN 'late' ELSE 'misdated' END AS timing,
       CASE WHEN minutes IS NULL THEN 'missing' WHEN minutes < 0 THEN 'negative' WHEN minutes = 0 THEN 'zero'
            WHEN minutes > 180 THEN 'long' ELSE 'normal' END AS duration_kind,
       count(*) AS n_rows, count(*) FILTER (trip_distance > 0 AND total_amount > 0) AS n_clean
FROM measured
GROUP BY ALL
