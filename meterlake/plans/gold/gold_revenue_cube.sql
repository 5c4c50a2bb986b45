-- Traffic and revenue for every subset of month, borough and payment method.
WITH labelled AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, borough,
           coalesce(description, 'Unknown') AS payment_method, total_amount
    FROM trips
    LEFT JOIN zones ON locationid = pulocationid
    LEFT JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
    WHERE trip_distance > 0 AND total_amount > 0
)
SELECT grouping(pickup_month, borough, payment_method)::INT AS rolled_up,
       pickup_month, borough, payment_method,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM labelled
GROUP BY CUBE (pickup_month, borough, payment_method)
HAVING count(*) > 0
