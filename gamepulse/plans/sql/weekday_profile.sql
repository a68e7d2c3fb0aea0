-- Mean and max players per game and day of week.
SELECT appid, day_of_week, count(*) AS hours, avg(player_count) AS mean_players,
       max(player_count) AS max_players
FROM hourly_activity GROUP BY appid, day_of_week
