-- Each clean record once, with its first file and its number of copies.
SELECT * EXCLUDE (file_month), min(file_month) AS file_month, count(*) AS copies
FROM trips
WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL
