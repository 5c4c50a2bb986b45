-- Negative bills and the charges they cancel.
WITH counted AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           abs(total_amount) AS amount,
           count(*) FILTER (total_amount > 0) AS n_charges, count(*) FILTER (total_amount < 0) AS n_reversals
    FROM trips
    WHERE isfinite(total_amount) AND total_amount <> 0
    GROUP BY ALL
)
SELECT *, least(n_charges, n_reversals) AS n_matched, n_reversals - n_matched AS n_orphans,
       n_matched * amount AS cancelled_amount
FROM counted
WHERE n_reversals > 0
