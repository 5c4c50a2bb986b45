-- Bills against the sum of their charges, per file and vendor.
WITH bills AS (
    SELECT file_month, vendorid, total_amount,
           [coalesce(charge, 0) FOR charge IN [
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
               congestion_surcharge, airport_fee, cbd_congestion_fee
           ]] AS charges
    FROM trips
), gaps AS (
    SELECT file_month, vendorid,
           CASE WHEN isfinite(total_amount) AND list_bool_and([isfinite(charge) FOR charge IN charges])
                THEN total_amount - list_sum(charges) END AS gap
    FROM bills
)
SELECT file_month, vendorid, count(*) FILTER (gap BETWEEN -0.005 AND 0.005) AS n_balanced,
       count(*) FILTER (gap > 0.005) AS n_over, count(*) FILTER (gap < -0.005) AS n_under,
       count(*) FILTER (gap IS NULL) AS n_unverifiable,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_amount
FROM gaps
GROUP BY ALL
