-- Daily rank by peak players and the movement since the game's previous day.
WITH r AS (
    SELECT appid, measured_date,
           CAST(row_number() OVER (PARTITION BY measured_date ORDER BY peak_players DESC, appid) AS INTEGER) AS rank
    FROM daily_activity
)
SELECT appid, measured_date, rank,
       lag(rank) OVER (PARTITION BY appid ORDER BY measured_date) AS prev_rank,
       CAST(lag(rank) OVER (PARTITION BY appid ORDER BY measured_date) - rank AS INTEGER) AS movement
FROM r
