-- Raw values counted in bins of width 1.
WITH cells AS (
    UNPIVOT trips ON trip_distance, fare_amount, tip_amount, total_amount INTO NAME column_name VALUE value
), bins AS (
    SELECT column_name, CASE WHEN value < 0 THEN -1 WHEN value >= 200 THEN 200 ELSE floor(value)::INT END AS bin,
           count(*) AS n
    FROM cells
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT *,
       sum(n) OVER (PARTITION BY column_name ORDER BY bin) / sum(n) OVER (PARTITION BY column_name) AS cumulative_share
FROM bins
