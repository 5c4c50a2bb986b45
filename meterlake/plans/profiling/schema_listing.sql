-- Every column of each input dataset, with types as Spark names them.
WITH sizes (dataset, n_rows) AS (
    SELECT 'trips', count(*) FROM trips
    UNION ALL SELECT 'trips_archive', count(*) FROM trips_archive
    UNION ALL SELECT 'zones', count(*) FROM zones
    UNION ALL SELECT 'data_dictionary', count(*) FROM data_dictionary
)
SELECT dataset, ordinal_position::INT AS ordinal, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       n_rows, count(*) OVER (PARTITION BY dataset)::INT AS n_columns
FROM sizes JOIN information_schema.columns ON table_name = dataset
