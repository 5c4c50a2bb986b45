-- Each monthly file against the four standard rules, and the rows that Silver gets of it.
WITH files AS (
    SELECT file_month, count(*) AS n_rows, count(*) FILTER (trip_distance > 0 AND total_amount > 0) AS clean,
           count(locationid) AS zoned, count(ratecodeid) AS rated,
           count(*) FILTER (date_trunc('month', tpep_pickup_datetime) = date_trunc('month', file_month)) AS timely
    FROM trips
    LEFT JOIN zones ON locationid = pulocationid
    GROUP BY ALL
), tests AS (
    SELECT file_month, clean, n_rows, unnest(['not_clean', 'no_zone', 'other_month', 'no_rate']) AS rule,
           n_rows - unnest([clean, zoned, timely, rated]) AS n_faulty, unnest([10, 3, 5, 12]) AS most_percent
    FROM files
)
SELECT file_month, rule, n_rows, n_faulty, 100 * n_faulty <= most_percent * n_rows AS passed,
       bool_and(passed) OVER (PARTITION BY file_month) AS released, if(released, clean, 0) AS silver_rows
FROM tests
