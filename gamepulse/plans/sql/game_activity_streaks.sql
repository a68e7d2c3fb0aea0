-- Runs of consecutive observed hours per game and the gap before each.
WITH i AS (
    SELECT appid, measured_at_hour,
           CAST(epoch(measured_at_hour) / 3600 AS BIGINT)
             - row_number() OVER (PARTITION BY appid ORDER BY measured_at_hour) AS island
    FROM hourly_activity
), runs AS (
    SELECT appid, min(measured_at_hour) AS run_start, max(measured_at_hour) AS run_end, count(*) AS hours
    FROM i GROUP BY appid, island
)
SELECT appid, run_start, run_end, hours,
       CAST((epoch(run_start) - epoch(lag(run_end) OVER (PARTITION BY appid ORDER BY run_start))) / 3600 - 1 AS BIGINT)
           AS gap_before
FROM runs
