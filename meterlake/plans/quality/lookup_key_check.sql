-- Ids that the new zone file repeats or lacks.
WITH listed AS (
    SELECT trim(field, '"')::BIGINT AS locationid, count(*) AS n
    FROM (SELECT line_no, split_part(line, ',', 1) AS field FROM zone_csv_lines)
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
      AND regexp_full_match(field, '[0-9]{1,18}|"[0-9]{1,18}"')
    GROUP BY ALL
), used AS (
    SELECT pulocationid AS locationid, count(*) AS n
    FROM trips
    WHERE trip_distance > 0 AND total_amount > 0 AND pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT locationid, 'repeated' AS problem, listed.n AS n_lines, coalesce(used.n, 0) AS trip_count,
       trip_count * (n_lines - 1) AS extra_rows
FROM listed LEFT JOIN used USING (locationid)
WHERE listed.n > 1
UNION ALL
SELECT locationid, 'missing', 0, n, 0
FROM used ANTI JOIN listed USING (locationid)
