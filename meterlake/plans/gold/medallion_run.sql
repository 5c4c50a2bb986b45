-- Rows, trips and revenue of the six datasets of a whole run.
WITH silver AS (
    SELECT pulocationid, total_amount, borough, coalesce(description, 'Unknown') AS payment_method
    FROM trips
    LEFT JOIN zones ON locationid = pulocationid
    LEFT JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
    WHERE trip_distance > 0 AND total_amount > 0
), sizes (dataset, n_rows) AS (
    SELECT 'silver_trips', count(*) FROM silver
    UNION ALL SELECT 'gold_borough', count(*) FROM (SELECT DISTINCT borough FROM silver)
    UNION ALL SELECT 'gold_profitability', count(*) FROM (SELECT DISTINCT borough FROM silver)
    UNION ALL SELECT 'gold_zone', count(*) FROM (SELECT DISTINCT pulocationid FROM silver)
    UNION ALL SELECT 'gold_payment', count(*) FROM (SELECT DISTINCT payment_method FROM silver)
)
SELECT dataset, n_rows, (SELECT count(*) FROM silver) AS trip_count,
       (SELECT sum(total_amount) FILTER (isfinite(total_amount)) FROM silver) AS revenue
FROM sizes
UNION ALL
SELECT 'bronze_trips', count(*), count(*), sum(total_amount) FILTER (isfinite(total_amount))
FROM trips
