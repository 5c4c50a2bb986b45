-- Rows and columns of each input dataset.
WITH sizes (dataset, n_rows) AS (
    SELECT 'trips', count(*) FROM trips
    UNION ALL SELECT 'trips_archive', count(*) FROM trips_archive
    UNION ALL SELECT 'zones', count(*) FROM zones
    UNION ALL SELECT 'data_dictionary', count(*) FROM data_dictionary
)
SELECT dataset, n_rows, count(*)::INT AS n_columns
FROM sizes JOIN information_schema.columns ON table_name = dataset
GROUP BY ALL
