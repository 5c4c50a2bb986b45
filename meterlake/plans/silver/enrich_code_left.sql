-- Every trip with its payment method.
SELECT trips.*, coalesce(description, 'Unknown') AS payment_method
FROM trips
LEFT JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
