-- Clean trips with both zones and all three codes in words.
SELECT trips.*,
       pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone,
       coalesce(payment.description, 'Unknown') AS payment_method,
       coalesce(rate.description, 'Unknown') AS rate_name,
       coalesce(vendor.description, 'Unknown') AS vendor_name
FROM trips
LEFT JOIN zones pickup ON pickup.locationid = pulocationid
LEFT JOIN zones dropoff ON dropoff.locationid = dolocationid
LEFT JOIN data_dictionary payment ON payment.category = 'payment_type' AND payment.code = payment_type
LEFT JOIN data_dictionary rate ON rate.category = 'RatecodeID' AND rate.code = ratecodeid
LEFT JOIN data_dictionary vendor ON vendor.category = 'VendorID' AND vendor.code = vendorid
WHERE trip_distance > 0 AND total_amount > 0
