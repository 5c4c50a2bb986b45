-- Ids and codes that trips use but the lookups lack.
WITH unmatched (column_name, code, file_month) AS (
    SELECT 'pulocationid', pulocationid, file_month FROM trips ANTI JOIN zones ON locationid = pulocationid
    UNION ALL
    SELECT 'dolocationid', dolocationid, file_month FROM trips ANTI JOIN zones ON locationid = dolocationid
    UNION ALL
    SELECT 'payment_type', payment_type, file_month
    FROM trips ANTI JOIN data_dictionary ON category = 'payment_type' AND code = payment_type
    UNION ALL
    SELECT 'ratecodeid', ratecodeid, file_month
    FROM trips ANTI JOIN data_dictionary ON category = 'RatecodeID' AND code = ratecodeid
    UNION ALL
    SELECT 'vendorid', vendorid, file_month
    FROM trips ANTI JOIN data_dictionary ON category = 'VendorID' AND code = vendorid
)
SELECT column_name, code, count(*) AS n_rows, min(file_month) AS first_file, max(file_month) AS last_file
FROM unmatched
GROUP BY ALL
