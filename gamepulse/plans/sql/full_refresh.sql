-- Row counts of the eight tables a full refresh builds (history: one run at 2025-07-01).
SELECT 'hourly_readings' AS table_name, count(*) AS row_count FROM hourly_readings
UNION ALL SELECT 'current_apps', count(*) FROM current_apps
UNION ALL SELECT 'current_metadata', count(*) FROM current_metadata
UNION ALL SELECT 'current_reviews', count(*) FROM current_reviews
UNION ALL SELECT 'game_dimension', count(*) FROM game_dimension
UNION ALL SELECT 'hourly_activity', count(*) FROM hourly_activity
UNION ALL SELECT 'daily_activity', count(*) FROM daily_activity
UNION ALL SELECT 'review_history', count(DISTINCT appid) FROM review_polls
          WHERE appid IS NOT NULL AND timezone('UTC', _loaded_at) <= TIMESTAMP '2025-07-01 00:00:00'
