-- Week-over-week change of each publisher's summed daily peaks, ranked within the week.
WITH per_pub AS (
    SELECT DISTINCT d.game_key, d.measured_date, d.peak_players,
           CAST(date_trunc('week', d.measured_date) AS DATE) AS week_start, u.publisher
    FROM daily_activity d
    JOIN game_dimension g ON g.game_key = d.game_key
    CROSS JOIN UNNEST(g.publishers) AS u(publisher)
), weekly AS (
    SELECT publisher, week_start, count(DISTINCT game_key) AS games,
           CAST(sum(peak_players) AS BIGINT) AS peak_sum
    FROM per_pub GROUP BY publisher, week_start
), moved AS (
    SELECT *, lag(peak_sum) OVER (PARTITION BY publisher ORDER BY week_start) AS prev_peak_sum,
           lag(week_start) OVER (PARTITION BY publisher ORDER BY week_start) AS prev_week
    FROM weekly
), pct AS (
    SELECT *,
           CASE WHEN prev_peak_sum IS NULL OR prev_peak_sum = 0 THEN NULL
                WHEN prev_week < (SELECT min(measured_date) FROM daily_activity) THEN NULL
                WHEN week_start + 6 > (SELECT max(measured_date) FROM daily_activity) THEN NULL
                ELSE CAST(CAST(sign(peak_sum - prev_peak_sum) * sign(prev_peak_sum)
                               * ((abs(peak_sum - prev_peak_sum) * 20000 + abs(prev_peak_sum))
                                  // (2 * abs(prev_peak_sum))) AS DOUBLE) / 100 AS DECIMAL(27, 2))
           END AS change_pct
    FROM moved
)
SELECT publisher, week_start, games, peak_sum, prev_peak_sum, change_pct,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY change_pct DESC NULLS LAST, publisher) AS INTEGER)
           AS momentum_rank
FROM pct
