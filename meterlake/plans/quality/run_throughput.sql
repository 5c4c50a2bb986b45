-- Outcomes and speed of the logged runs, per day on which they started.
WITH parsed AS (
    SELECT log_file, line_id,
           unnest(regexp_extract(
               line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([A-Z]+) - (.*)$', ['stamp', 'level', 'message']
           ))
    FROM run_log
), numbered AS (
    SELECT *, try_strptime(stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           count(*) FILTER (message = 'RUN START') OVER (PARTITION BY log_file ORDER BY line_id) AS run
    FROM parsed
    WHERE logged_at IS NOT NULL
), runs AS (
    SELECT arg_min(logged_at, line_id) AS started_at, epoch(arg_max(logged_at, line_id) - started_at) AS seconds,
           arg_max(try_cast(message[17:] AS BIGINT), line_id)
               FILTER (regexp_full_match(message, 'Rows processed: [0-9]{1,18}')) AS n,
           bool_or(level = 'ERROR') AS failed, bool_or(message = 'RUN END OK') AS ended,
           ended AND NOT failed AND n IS NOT NULL AND seconds > 0 AS timed
    FROM numbered
    WHERE run > 0
    GROUP BY log_file, run
)
SELECT started_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (NOT failed AND NOT ended) AS unfinished_runs,
       max(seconds) FILTER (timed) AS longest_seconds,
       sum(n) FILTER (timed) / sum(seconds) FILTER (timed) AS rows_per_second
FROM runs
GROUP BY ALL
