-- The shape and ingestion date of the three Bronze datasets.
SELECT 'trips' AS dataset, count(*) AS n_rows,
       (SELECT count(*) + 3 FROM (DESCRIBE trips))::INT AS n_columns,
       2026 AS year, 5 AS month, 10 AS day
FROM trips
UNION ALL
SELECT 'zones', count(*), 4, NULL, NULL, NULL
FROM zone_csv_lines
WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND trim(line, ' ') <> ''
UNION ALL
SELECT 'data_dictionary', count(*), 6, 2026, 5, 10
FROM data_dictionary
