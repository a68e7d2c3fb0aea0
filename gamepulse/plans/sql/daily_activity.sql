-- Daily peak, trough, whole-number mean and earliest peak hour per game.
SELECT game_key, appid, measured_date,
       count(*) AS hours_observed,
       max(player_count) AS peak_players,
       min(player_count) AS trough_players,
       round(avg(player_count)) AS avg_players,
       CAST(first(hour_of_day ORDER BY player_count DESC, hour_of_day ASC) AS INTEGER)
           AS peak_hour_utc
FROM hourly_activity
GROUP BY game_key, appid, measured_date
