-- Players per publisher and day with a dense rank by summed peaks.
WITH per_pub AS (
    SELECT DISTINCT d.game_key, d.measured_date, d.peak_players, d.avg_players, u.publisher
    FROM daily_activity d
    JOIN game_dimension g ON g.game_key = d.game_key
    CROSS JOIN UNNEST(g.publishers) AS u(publisher)
), agg AS (
    SELECT publisher, measured_date, count(DISTINCT game_key) AS games,
           CAST(sum(peak_players) AS BIGINT) AS peak_sum, sum(avg_players) AS avg_sum
    FROM per_pub GROUP BY publisher, measured_date
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY measured_date ORDER BY peak_sum DESC) AS INTEGER) AS rank
FROM agg
