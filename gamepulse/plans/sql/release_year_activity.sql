-- Activity by release-year cohort.
SELECT CAST(year(g.release_date) AS INTEGER) AS release_year, count(DISTINCT d.game_key) AS games,
       sum(d.avg_players) AS avg_players_sum, max(d.peak_players) AS peak_max
FROM daily_activity d JOIN game_dimension g ON g.game_key = d.game_key
GROUP BY 1
