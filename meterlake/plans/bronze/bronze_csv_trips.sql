-- Each record line of the CSV exports: its typed values, or its problem.
WITH split AS (
    SELECT line_id, file_name, string_split(line, ',') AS f
    FROM trip_csv_lines
    WHERE line <> '' AND NOT starts_with(lower(line), 'vendorid,')
), judged AS (
    SELECT *,
           CASE WHEN len(f) <> 11 THEN 'field_count'
                WHEN NOT list_bool_and([
                    CASE WHEN f[i] = '' THEN true
                         WHEN i IN (1, 6, 7, 8) THEN regexp_full_match(f[i], '-?[0-9]{1,9}')
                         WHEN i IN (2, 3) THEN length(f[i]) = 19
                              AND f[i] IS NOT DISTINCT FROM try_cast(f[i] AS TIMESTAMP)::VARCHAR
                         ELSE regexp_full_match(f[i], '-?[0-9]{1,9}(\.[0-9]+)?') END
                    FOR i IN range(1, 12)
                ]) THEN 'bad_value' END AS problem
    FROM split
), accepted AS (
    SELECT *, CASE WHEN problem IS NULL THEN [nullif(field, '') FOR field IN f] END AS v
    FROM judged
)
SELECT line_id, file_name, v[1]::INT AS vendorid,
       v[2]::TIMESTAMP AS tpep_pickup_datetime, v[3]::TIMESTAMP AS tpep_dropoff_datetime,
       v[4]::DOUBLE AS passenger_count, v[5]::DOUBLE AS trip_distance,
       v[6]::BIGINT AS pulocationid, v[7]::BIGINT AS dolocationid, v[8]::BIGINT AS payment_type,
       v[9]::DOUBLE AS fare_amount, v[10]::DOUBLE AS tip_amount, v[11]::DOUBLE AS total_amount, problem
FROM accepted
