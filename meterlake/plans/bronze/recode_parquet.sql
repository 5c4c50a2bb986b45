-- Recompression changes no row.
SELECT *
FROM trips
