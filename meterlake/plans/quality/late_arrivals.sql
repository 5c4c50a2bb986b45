-- The clean trips of each pickup month by the file that brought them.
WITH totals AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, file_month,
           count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
    FROM trips
    WHERE trip_distance > 0 AND total_amount > 0 AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(trip_count) FILTER (file_month <= this.file_month) / sum(trip_count)
        FROM totals WHERE pickup_month = this.pickup_month) AS known_share
FROM totals this
