-- What becomes of the rows of each monthly file.
SELECT file_month, count(*) AS rows_in, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (kept IS NOT TRUE) AS rows_rejected,
       count(*) FILTER (kept AND locationid IS NULL) AS unmatched_zone,
       count(*) FILTER (kept AND description = 'Unknown') AS unknown_listed,
       count(*) FILTER (kept AND payment_type IS NULL) AS unknown_null,
       count(*) FILTER (kept AND payment_type IS NOT NULL AND code IS NULL) AS unknown_unlisted
FROM (SELECT *, trip_distance > 0 AND total_amount > 0 AS kept FROM trips)
LEFT JOIN zones ON locationid = pulocationid
LEFT JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
GROUP BY ALL
