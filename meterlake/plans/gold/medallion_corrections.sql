-- The four core marts over the trips as corrected.
WITH winners AS (
    SELECT * FROM trip_corrections
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
), corrected AS (
    SELECT t.* FROM trips t
    ANTI JOIN winners w
        ON t.vendorid IS NOT DISTINCT FROM w.vendorid
       AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
       AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
       AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
       AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
    UNION ALL BY NAME
    SELECT * FROM winners WHERE NOT withdrawn
), silver AS (
    SELECT unnest(['zone', 'borough', 'payment', 'profitability']) AS mart, pulocationid AS zone_id, borough AS area,
           coalesce(description, 'Unknown') AS method, total_amount, trip_distance,
           isfinite(total_amount) AND isfinite(trip_distance) AS measured
    FROM corrected
    LEFT JOIN zones ON locationid = pulocationid
    LEFT JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
    WHERE trip_distance > 0 AND total_amount > 0
)
SELECT mart, if(mart = 'zone', zone_id, NULL) AS pulocationid,
       if(mart IN ('borough', 'profitability'), area, NULL) AS borough,
       if(mart = 'payment', method, NULL) AS payment_method,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       sum(total_amount) FILTER (measured AND mart = 'profitability') / sum(trip_distance) FILTER (measured)
           AS amount_per_mile
FROM silver
GROUP BY ALL
