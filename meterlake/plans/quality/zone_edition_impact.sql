-- Clean trips whose pickup borough the new zone edition changes.
WITH split AS (
    SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
), unquoted AS (
    SELECT line_no, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM split
), edition AS (
    SELECT try_cast(fields[1] AS BIGINT) AS locationid, last(fields[2] ORDER BY line_no) AS borough
    FROM unquoted
    WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT zones.borough AS borough_before, edition.borough AS borough_after, count(DISTINCT pulocationid) AS zones,
       count(*) AS trip_count, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM trips
JOIN edition ON edition.locationid = pulocationid
LEFT JOIN zones ON zones.locationid = pulocationid
WHERE trip_distance > 0 AND total_amount > 0 AND zones.borough IS DISTINCT FROM edition.borough
GROUP BY ALL
