-- One row per logged run.
WITH parsed AS (
    SELECT log_file, line_id,
           unnest(regexp_extract(
               line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([A-Z]+) - (.*)$', ['stamp', 'level', 'message']
           ))
    FROM run_log
), assigned AS (
    SELECT *, try_strptime(stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           max(line_id) FILTER (message = 'RUN START') OVER (PARTITION BY log_file ORDER BY line_id) AS start_line_id
    FROM parsed
    WHERE logged_at IS NOT NULL
)
SELECT start_line_id, log_file, arg_min(logged_at, line_id) AS started_at, arg_max(logged_at, line_id) AS last_seen_at,
       arg_max(try_cast(message[17:] AS BIGINT), line_id)
           FILTER (regexp_full_match(message, 'Rows processed: [0-9]{1,18}')) AS rows_processed,
       CASE WHEN bool_or(level = 'ERROR') THEN 'failed' WHEN bool_or(message = 'RUN END OK') THEN 'succeeded'
            ELSE 'unfinished' END AS status
FROM assigned
WHERE start_line_id IS NOT NULL
GROUP BY start_line_id, log_file
