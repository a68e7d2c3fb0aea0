-- Hourly fact: previous observed count, change, 24-row mean and growth percent.
WITH keyed AS (
    SELECT g.game_key, h.appid, h.measured_at_hour, h.measured_date, h.player_count
    FROM hourly_readings h
    JOIN game_dimension g ON g.appid = h.appid
), trended AS (
    SELECT *,
           lag(player_count) OVER w AS prev,
           avg(player_count) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS ma
    FROM keyed
    WINDOW w AS (PARTITION BY appid ORDER BY measured_at_hour)
)
SELECT game_key, appid, measured_at_hour, measured_date,
       CAST(hour(measured_at_hour) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(measured_at_hour) + 1 AS INTEGER) AS day_of_week,
       player_count, prev AS player_count_prev_hour, player_count - prev AS player_delta_hour,
       round(ma, 2) AS player_count_ma_24h,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(CAST(sign(player_count - prev) * sign(prev)
                           * ((abs(player_count - prev) * 20000 + abs(prev)) // (2 * abs(prev)))
                           AS DOUBLE) / 100 AS DECIMAL(27, 2))
       END AS player_growth_pct_hour
FROM trended
