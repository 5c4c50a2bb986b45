-- Each of the nine charges by month and borough.
WITH charges AS (
    FROM (SELECT * FROM trips WHERE trip_distance > 0 AND total_amount > 0)
    UNPIVOT INCLUDE NULLS (charge FOR component IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee, cbd_congestion_fee
    ))
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, borough, component,
       coalesce(sum(charge) FILTER (isfinite(charge)), 0) AS amount,
       count(*) FILTER (isfinite(charge) AND charge > 0) AS charged_trips,
       count(*) FILTER (charge IS NULL OR NOT isfinite(charge)) AS missing_trips
FROM charges
LEFT JOIN zones ON locationid = pulocationid
GROUP BY ALL
