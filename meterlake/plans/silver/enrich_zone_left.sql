-- Every trip with the labels of its pickup zone.
SELECT trips.*, borough, zone, service_zone
FROM trips
LEFT JOIN zones ON locationid = pulocationid
