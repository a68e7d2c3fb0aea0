-- Each genre's share of a week's summed average players, with its change from the week before.
WITH days AS (
    SELECT d.game_key, d.measured_date, d.avg_players, CAST(date_trunc('week', d.measured_date) AS DATE) AS week_start
    FROM daily_activity d
), weeks AS (
    SELECT week_start, count(DISTINCT measured_date) AS days, sum(avg_players) AS total FROM days GROUP BY 1
), genres AS (
    SELECT game_key, unnest(CASE WHEN len(list_distinct(genres)) > 0 THEN list_distinct(genres) ELSE ['(none)'] END) AS genre
    FROM game_dimension
), shares AS (
    SELECT week_start, genre, w.days, sum(avg_players) AS avg_players_sum, sum(avg_players) / NULLIF(any_value(w.total), 0) AS share
    FROM days JOIN genres USING (game_key) JOIN weeks w USING (week_start) GROUP BY ALL
)
SELECT s.week_start, s.genre, s.days, s.avg_players_sum, s.share,
       CASE WHEN s.days = 7 AND w.days = 7 AND w.total <> 0 THEN s.share - coalesce(p.share, 0) END AS share_change
FROM shares s
LEFT JOIN weeks w ON w.week_start = s.week_start - 7
LEFT JOIN shares p ON p.week_start = s.week_start - 7 AND p.genre = s.genre
