-- Summed daily mean and peak per genre; no genres means '(none)'.
WITH per_genre AS (
    SELECT DISTINCT d.game_key, d.measured_date, d.peak_players, d.avg_players, u.genre
    FROM daily_activity d
    JOIN game_dimension g ON g.game_key = d.game_key
    CROSS JOIN UNNEST(CASE WHEN len(g.genres) > 0 THEN g.genres ELSE ['(none)'] END) AS u(genre)
)
SELECT genre, measured_date, count(*) AS games, sum(avg_players) AS avg_players_sum,
       CAST(sum(peak_players) AS BIGINT) AS peak_players_sum
FROM per_genre GROUP BY genre, measured_date
