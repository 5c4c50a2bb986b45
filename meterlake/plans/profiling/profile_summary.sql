-- Statistics of each raw measure, NaN included. A row of nulls keeps an empty table's measures listed.
WITH cells AS (
    FROM (SELECT * FROM trips UNION ALL BY NAME SELECT NULL AS vendorid)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
    ))
), summed AS (
    SELECT column_name, count(value) AS n, avg(value) AS mean_value, list(value ORDER BY value NULLS LAST) AS sorted
    FROM cells
    GROUP BY ALL
)
SELECT column_name, n, mean_value, sorted[1] AS min_value, sorted[(n + 3) // 4] AS p25,
       sorted[(n + 1) // 2] AS p50, sorted[(3 * n + 3) // 4] AS p75, sorted[n] AS max_value
FROM summed
