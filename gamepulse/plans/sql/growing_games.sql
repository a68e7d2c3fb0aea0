-- The 50 games with the highest growth in their latest hour.
WITH latest AS (
    SELECT * FROM hourly_activity
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY measured_at_hour DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY player_growth_pct_hour DESC, player_count DESC, appid) AS INTEGER) AS rank,
       appid, measured_at_hour, player_count, player_growth_pct_hour, player_count_ma_24h
FROM latest
WHERE player_growth_pct_hour IS NOT NULL AND player_count_ma_24h >= 100
ORDER BY rank
LIMIT 50
