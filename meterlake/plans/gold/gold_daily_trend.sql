-- Each borough's days with their moving figures.
WITH days AS (
    SELECT borough, tpep_pickup_datetime::DATE AS pickup_date,
           count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
    FROM trips
    LEFT JOIN zones ON locationid = pulocationid
    WHERE trip_distance > 0 AND total_amount > 0 AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT today.borough, today.pickup_date, today.trip_count, today.revenue,
       sum(past.trip_count) FILTER (today.pickup_date - past.pickup_date < 7) / 7 AS avg_trips_7d,
       today.trip_count / max(past.trip_count) FILTER (today.pickup_date - past.pickup_date = 7) AS week_ratio,
       sum(past.revenue) FILTER (past.pickup_date >= date_trunc('month', today.pickup_date)) AS month_revenue
FROM days today
JOIN days past ON past.borough IS NOT DISTINCT FROM today.borough AND past.pickup_date <= today.pickup_date
GROUP BY today.borough, today.pickup_date, today.trip_count, today.revenue
