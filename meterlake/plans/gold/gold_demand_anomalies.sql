-- Borough days far from the same weekday of the four weeks before.
WITH days AS (
    SELECT borough, tpep_pickup_datetime::DATE AS pickup_date,
           count(*) AS trip_count
    FROM trips
    LEFT JOIN zones ON locationid = pulocationid
    WHERE trip_distance > 0 AND total_amount > 0 AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT past.borough, dates.pickup_date, avg(past.trip_count) AS expected
    FROM (SELECT DISTINCT pickup_date FROM days) dates
    JOIN days past ON dates.pickup_date - past.pickup_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
), counted AS (
    SELECT judged.borough, judged.pickup_date, coalesce(days.trip_count, 0) AS trip_count, expected
    FROM judged
    LEFT JOIN days ON days.borough IS NOT DISTINCT FROM judged.borough AND days.pickup_date = judged.pickup_date
)
SELECT *, if(trip_count > expected, 'surge', 'drop') AS direction
FROM counted
WHERE trip_count > 1.5 * expected OR trip_count < expected / 2
