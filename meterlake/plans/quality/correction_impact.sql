-- What the last correction of each trip does to the clean trips, per vendor.
WITH winners AS (
    SELECT *, (NOT withdrawn AND trip_distance > 0 AND total_amount > 0) IS TRUE AS stays_in
    FROM trip_corrections
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
), compared AS (
    SELECT w.correction_id, w.vendorid, stays_in, w.total_amount AS new_bill, count(t.file_month) AS old_rows,
           sum(t.total_amount) FILTER (isfinite(t.total_amount)) AS old_bills
    FROM winners w
    LEFT JOIN (SELECT * FROM trips WHERE trip_distance > 0 AND total_amount > 0) t
        ON t.vendorid IS NOT DISTINCT FROM w.vendorid
       AND t.tpep_pickup_datetime IS NOT DISTINCT FROM w.tpep_pickup_datetime
       AND t.tpep_dropoff_datetime IS NOT DISTINCT FROM w.tpep_dropoff_datetime
       AND t.pulocationid IS NOT DISTINCT FROM w.pulocationid
       AND t.dolocationid IS NOT DISTINCT FROM w.dolocationid
    GROUP BY ALL
)
SELECT vendorid, if(old_rows > 0, if(stays_in, 'restated', 'removed'), if(stays_in, 'added', 'none')) AS effect,
       count(*) AS corrected_trips, sum(old_rows)::BIGINT AS rows_replaced,
       coalesce(sum(old_bills), 0) AS revenue_before,
       coalesce(sum(new_bill) FILTER (stays_in AND isfinite(new_bill)), 0) AS revenue_after
FROM compared
GROUP BY ALL
