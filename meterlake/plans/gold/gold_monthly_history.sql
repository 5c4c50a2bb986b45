-- Clean trips of all three layouts by pickup month.
WITH exported AS MATERIALIZED (
    SELECT [nullif(field, '') FOR field IN f] AS v
    FROM (SELECT string_split(line, ',') AS f FROM trip_csv_lines)
    WHERE len(f) = 11 AND list_bool_and([
        CASE WHEN f[i] = '' THEN true
             WHEN i IN (1, 6, 7, 8) THEN regexp_full_match(f[i], '-?[0-9]{1,9}')
             WHEN i IN (2, 3) THEN length(f[i]) = 19 AND f[i] IS NOT DISTINCT FROM try_cast(f[i] AS TIMESTAMP)::VARCHAR
             ELSE regexp_full_match(f[i], '-?[0-9]{1,9}(\.[0-9]+)?') END
        FOR i IN range(1, 12)
    ])
), history (layout, pickup, miles, bill, by_card) AS (
    SELECT 'current', tpep_pickup_datetime, trip_distance, total_amount, payment_type = 1 FROM trips
    UNION ALL
    SELECT 'archive', tpep_pickup_datetime, trip_distance, total_amount, regexp_full_match(payment_type, ' *0{0,17}1 *')
    FROM trips_archive
    UNION ALL
    SELECT 'csv', v[2]::TIMESTAMP, v[5]::DOUBLE, v[11]::DOUBLE, v[8]::BIGINT = 1 FROM exported
)
SELECT date_trunc('month', pickup)::DATE AS pickup_month, layout, count(*) AS trip_count,
       sum(bill) FILTER (isfinite(bill)) AS revenue, count(*) FILTER (by_card) / count(*) AS card_share
FROM history
WHERE miles > 0 AND bill > 0
GROUP BY ALL
