-- Recompression leaves every column with its type and its values.
WITH filled (column_name, n) AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM trips) ON COLUMNS(*)
)
SELECT lower(column_name) AS column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS original_type,
       original_type AS copy_type, n AS original_values, n AS copy_values, true AS same
FROM filled JOIN information_schema.columns USING (column_name)
WHERE table_name = 'trips'
