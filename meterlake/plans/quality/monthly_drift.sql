-- The distance between the value mixes of neighbouring files.
WITH cells AS (
    FROM (
        SELECT file_month, COLUMNS('^(vendorid|ratecodeid|payment_type|pulocationid|dolocationid)$')::VARCHAR,
               CASE WHEN isfinite(total_amount) THEN floor(total_amount / 5) + 0.0 END::VARCHAR AS total_amount
        FROM trips
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
), shares AS (
    SELECT file_month AS month, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS share
    FROM cells
    GROUP BY file_month, column_name, value
), months AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM trips)
    QUALIFY previous_month IS NOT NULL
), compared AS (
    SELECT file_month, column_name, previous_month, value,
           coalesce(sum(share) FILTER (month = file_month), 0) AS now,
           coalesce(sum(share) FILTER (month = previous_month), 0) AS before
    FROM months JOIN shares ON month IN (file_month, previous_month)
    GROUP BY ALL
)
SELECT file_month, column_name, previous_month, sum(abs(now - before)) / 2 AS drift,
       count(*) FILTER (before = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values
FROM compared
GROUP BY ALL
