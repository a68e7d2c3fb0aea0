-- Each game's share of the day's summed average players.
SELECT appid, measured_date, avg_players,
       CASE WHEN sum(avg_players) OVER (PARTITION BY measured_date) <> 0
            THEN avg_players / sum(avg_players) OVER (PARTITION BY measured_date) END AS share
FROM daily_activity
