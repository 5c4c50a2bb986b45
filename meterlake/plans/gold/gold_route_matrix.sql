-- Traffic, revenue and travel times of each ordered pair of zones.
WITH routes AS (
    SELECT pulocationid, dolocationid,
           count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
           count(*) FILTER (minutes BETWEEN 1 AND 180) AS timed_trips,
           list_sort(list(minutes) FILTER (minutes BETWEEN 1 AND 180)) AS sorted
    FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes FROM trips)
    WHERE trip_distance > 0 AND total_amount > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted),
       sorted[(timed_trips + 1) // 2] AS p50_minutes, sorted[(9 * timed_trips + 9) // 10] AS p90_minutes
FROM routes
