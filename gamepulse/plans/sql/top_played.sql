-- The 100 games with the highest peak on the latest day.
SELECT CAST(row_number() OVER (ORDER BY peak_players DESC, appid) AS INTEGER) AS rank,
       appid, game_key, peak_players
FROM daily_activity
WHERE measured_date = (SELECT max(measured_date) FROM daily_activity)
ORDER BY rank LIMIT 100
