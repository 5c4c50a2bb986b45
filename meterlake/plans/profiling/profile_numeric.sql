-- Statistics of each measure's finite values. A row of nulls keeps an empty layer listed.
WITH layers AS (
    SELECT *, 'raw' AS layer FROM trips
    UNION ALL BY NAME SELECT *, 'clean' AS layer FROM trips WHERE trip_distance > 0 AND total_amount > 0
    UNION ALL BY NAME SELECT unnest(['raw', 'clean']) AS layer
), cells AS (
    SELECT layer, column_name, CASE WHEN isfinite(reading) THEN reading END AS value
    FROM layers
    UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
    ))
), summed AS (
    SELECT layer, column_name, count(value) AS n, avg(value) AS mean_value,
           list(value ORDER BY value NULLS LAST) AS sorted
    FROM cells
    GROUP BY ALL
)
SELECT layer, column_name, n, mean_value, sorted[1] AS min_value, sorted[(n + 3) // 4] AS p25,
       sorted[(n + 1) // 2] AS p50, sorted[(3 * n + 3) // 4] AS p75, sorted[n] AS max_value
FROM summed
