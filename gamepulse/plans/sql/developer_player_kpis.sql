-- Totals per developer across their games.
WITH per_dev AS (
    SELECT DISTINCT d.game_key, d.measured_date, d.peak_players, d.avg_players, u.developer
    FROM daily_activity d
    JOIN game_dimension g ON g.game_key = d.game_key
    CROSS JOIN UNNEST(g.developers) AS u(developer)
)
SELECT developer, count(DISTINCT game_key) AS games, count(*) AS days,
       max(peak_players) AS peak_max, avg(avg_players) AS avg_of_avg
FROM per_dev GROUP BY developer
