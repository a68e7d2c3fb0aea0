-- One summary row per game over the whole period.
SELECT game_key, appid, min(measured_at_hour) AS first_hour, max(measured_at_hour) AS last_hour,
       count(*) AS hours, max(player_count) AS peak_players,
       first(measured_at_hour ORDER BY player_count DESC, measured_at_hour) AS peak_at,
       avg(player_count) AS mean_players
FROM hourly_activity GROUP BY game_key, appid
