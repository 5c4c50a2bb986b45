-- The columns of the current and the archived layout, side by side.
WITH filled (table_name, column_name, n) AS (
    SELECT 'trips', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'trips_archive', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips_archive) ON COLUMNS(*))
), typed AS (
    SELECT table_name = 'trips' AS is_current, lower(column_name) AS column_name, n,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
    FROM filled JOIN information_schema.columns USING (table_name, column_name)
)
SELECT column_name, max(data_type) FILTER (is_current) AS current_type,
       max(data_type) FILTER (NOT is_current) AS archive_type,
       CASE WHEN current_type = archive_type THEN 'same' WHEN current_type <> archive_type THEN 'retyped'
            WHEN archive_type IS NULL THEN 'added' ELSE 'removed' END AS status,
       max(n) FILTER (is_current) AS current_values, max(n) FILTER (NOT is_current) AS archive_values
FROM typed
GROUP BY column_name
