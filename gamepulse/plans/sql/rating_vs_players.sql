-- Critic rating against player figures for matched, rated games.
SELECT g.appid, g.igdb_rating,
       CAST(least(floor(g.igdb_rating / 10) * 10, 90) AS INTEGER) AS rating_band,
       count(*) AS days, avg(d.avg_players) AS mean_avg_players, max(d.peak_players) AS max_peak,
       g.positive_ratio
FROM game_dimension g
JOIN daily_activity d ON d.game_key = g.game_key
WHERE g.has_igdb_match AND g.igdb_rating IS NOT NULL
GROUP BY g.appid, g.igdb_rating, g.positive_ratio
