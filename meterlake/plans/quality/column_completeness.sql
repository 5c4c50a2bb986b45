-- Null, NaN, zero, negative and distinct values per file and column.
WITH cells AS (
    FROM (SELECT file_month, COLUMNS(* EXCLUDE (file_month))::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
), typed AS (
    SELECT *, CASE WHEN column_name <> 'store_and_fwd_flag' THEN try_cast(text AS DOUBLE) END AS number
    FROM cells
)
SELECT file_month, column_name, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count, count(*) FILTER (number = 0) AS zero_count,
       count(*) FILTER (number < 0) AS negative_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN 'nan' ELSE text END) AS distinct_count
FROM typed
GROUP BY ALL
