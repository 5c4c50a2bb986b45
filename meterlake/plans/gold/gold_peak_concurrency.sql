-- Each day's peak of trips under way, by one sweep over all of time.
WITH kept AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE trip_distance > 0 AND total_amount > 0 AND epoch(dropoff - pickup) BETWEEN 60 AND 180 * 60
), events (instant, change) AS (
    SELECT pickup, 1 FROM kept UNION ALL SELECT dropoff, -1 FROM kept
), levels AS (
    SELECT instant, change, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM events
)
SELECT instant::DATE AS pickup_date, count(*) AS trip_count, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
