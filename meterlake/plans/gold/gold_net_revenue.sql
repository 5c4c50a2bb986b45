-- Each clean, priced trip marked as a copy, as cancelled, or as standing, and summed by month.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY struct_pack(*COLUMNS(* EXCLUDE (file_month)))) > 1 AS copied,
           (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            abs(total_amount))::VARCHAR AS bill
    FROM trips
    WHERE isfinite(total_amount)
), reversals AS (
    SELECT bill, count(*) AS n FROM marked WHERE total_amount < 0 AND NOT copied GROUP BY bill
), charges AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, total_amount AS amount, copied,
           NOT copied AND row_number() OVER (PARTITION BY bill, copied) <= coalesce(n, 0) AS cancelled
    FROM marked LEFT JOIN reversals USING (bill)
    WHERE trip_distance > 0 AND total_amount > 0
)
SELECT pickup_month, count(*) AS gross_trips, sum(amount) AS gross_revenue,
       count(*) FILTER (copied) AS copied_trips, sum(if(copied, amount, 0)) AS copied_revenue,
       count(*) FILTER (cancelled) AS cancelled_trips, sum(if(cancelled, amount, 0)) AS cancelled_revenue,
       count(*) FILTER (NOT (copied OR cancelled)) AS net_trips, sum(if(copied OR cancelled, 0, amount)) AS net_revenue
FROM charges
GROUP BY ALL
