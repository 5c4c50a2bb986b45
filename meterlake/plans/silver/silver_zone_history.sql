-- The versions of each zone once the new edition holds, with the clean trips of their time.
WITH split AS (
    SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
), unquoted AS (
    SELECT line_no, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM split
), edition AS (
    SELECT try_cast(fields[1] AS BIGINT) AS locationid, fields[2] AS borough, fields[3] AS zone,
           fields[4] AS service_zone
    FROM unquoted
    WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_no DESC) = 1
), changes AS (
    SELECT * FROM edition EXCEPT SELECT locationid, borough, zone, service_zone FROM zones
), versions AS (
    SELECT locationid, NULL::DATE AS valid_from,
           if(locationid IN (SELECT locationid FROM changes), DATE '2025-03-01', NULL) AS valid_to,
           borough, zone, service_zone
    FROM zones
    UNION ALL
    SELECT locationid, DATE '2025-03-01', NULL, borough, zone, service_zone FROM changes
)
SELECT versions.*, count(pulocationid) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM versions
LEFT JOIN (SELECT * FROM trips WHERE trip_distance > 0 AND total_amount > 0)
    ON pulocationid = locationid
   AND tpep_pickup_datetime::DATE >= coalesce(valid_from, '-infinity')
   AND tpep_pickup_datetime::DATE < coalesce(valid_to, 'infinity')
GROUP BY ALL
