-- The lookup in use merged with the last line per id of the new edition.
WITH split AS (
    SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND trim(line, ' ') <> ''
), unquoted AS (
    SELECT line_no, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM split
), edition AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN fields[1]::BIGINT END AS locationid,
           fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
    FROM unquoted
), latest AS (
    SELECT * FROM edition
    WHERE locationid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
)
SELECT locationid, n.borough, n.zone, n.service_zone,
       CASE WHEN o.locationid IS NULL THEN 'inserted'
            WHEN n.borough IS NOT DISTINCT FROM o.borough AND n.zone IS NOT DISTINCT FROM o.zone
                 AND n.service_zone IS NOT DISTINCT FROM o.service_zone THEN 'unchanged'
            ELSE 'updated' END AS status
FROM latest n LEFT JOIN zones o USING (locationid)
UNION ALL
SELECT locationid, borough, zone, service_zone, 'retired'
FROM zones ANTI JOIN latest USING (locationid)
