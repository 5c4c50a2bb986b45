-- Each zone's main destination, and the areas that these ties connect.
WITH RECURSIVE routes AS (
    SELECT pulocationid AS origin, dolocationid AS destination, count(*) AS n
    FROM trips
    WHERE trip_distance > 0 AND total_amount > 0 AND pulocationid <> dolocationid
    GROUP BY ALL
), main AS (
    SELECT origin AS locationid, first(destination ORDER BY n DESC, destination) AS main_destination
    FROM routes
    GROUP BY origin
), ties (a, b) AS (
    SELECT locationid, main_destination FROM main UNION ALL SELECT main_destination, locationid FROM main
), reached (locationid, other) AS (
    SELECT id, id FROM (SELECT unnest([origin, destination]) AS id FROM routes)
    UNION
    SELECT locationid, b FROM reached JOIN ties ON a = other
)
SELECT locationid, main_destination, min(other) AS area_id, count(*) AS area_zones
FROM reached LEFT JOIN main USING (locationid)
GROUP BY ALL
