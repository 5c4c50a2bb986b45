-- Departures and arrivals of every zone in each hour of the day.
WITH clean AS (
    SELECT * FROM trips WHERE trip_distance > 0 AND total_amount > 0
), leaving AS (
    SELECT pulocationid AS locationid, hour(tpep_pickup_datetime) AS hour_of_day, count(*) AS n
    FROM clean WHERE locationid IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY ALL
), arriving AS (
    SELECT dolocationid AS locationid, hour(tpep_dropoff_datetime) AS hour_of_day, count(*) AS n
    FROM clean WHERE locationid IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT locationid, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT locationid FROM zones UNION SELECT locationid FROM leaving UNION SELECT locationid FROM arriving)
)
SELECT grid.locationid, grid.hour_of_day, zone, coalesce(leaving.n, 0) AS departures,
       coalesce(arriving.n, 0) AS arrivals, arrivals - departures AS surplus
FROM grid
LEFT JOIN zones USING (locationid)
LEFT JOIN leaving USING (locationid, hour_of_day)
LEFT JOIN arriving USING (locationid, hour_of_day)
