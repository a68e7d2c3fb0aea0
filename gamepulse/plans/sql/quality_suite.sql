-- The 29 declared data rules: violations and status per rule.
WITH counts AS (
    SELECT 'player_readings' AS table_name, 'not_null' AS rule, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS violations FROM player_readings
    UNION ALL
    SELECT 'hourly_readings' AS table_name, 'not_null' AS rule, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS violations FROM hourly_readings
    UNION ALL
    SELECT 'hourly_readings' AS table_name, 'not_null' AS rule, 'measured_at_hour' AS column_name, count(*) FILTER (WHERE measured_at_hour IS NULL) AS violations FROM hourly_readings
    UNION ALL
    SELECT 'hourly_readings' AS table_name, 'not_null' AS rule, 'player_count' AS column_name, count(*) FILTER (WHERE player_count IS NULL) AS violations FROM hourly_readings
    UNION ALL
    SELECT 'hourly_readings', 'unique', 'appid, measured_at_hour', (SELECT count(*) FROM (SELECT appid, measured_at_hour FROM hourly_readings WHERE appid IS NOT NULL OR measured_at_hour IS NOT NULL GROUP BY appid, measured_at_hour HAVING count(*) > 1))
    UNION ALL
    SELECT 'hourly_readings', 'between', 'player_count', count(*) FILTER (WHERE player_count IS NOT NULL AND NOT (player_count BETWEEN 0 AND 5000000)) FROM hourly_readings
    UNION ALL
    SELECT 'current_apps' AS table_name, 'not_null' AS rule, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS violations FROM current_apps
    UNION ALL
    SELECT 'current_apps' AS table_name, 'not_null' AS rule, 'app_name' AS column_name, count(*) FILTER (WHERE app_name IS NULL) AS violations FROM current_apps
    UNION ALL
    SELECT 'current_apps', 'unique', 'appid', (SELECT count(*) FROM (SELECT appid FROM current_apps WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1))
    UNION ALL
    SELECT 'current_metadata' AS table_name, 'not_null' AS rule, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS violations FROM current_metadata
    UNION ALL
    SELECT 'current_metadata', 'unique', 'appid', (SELECT count(*) FROM (SELECT appid FROM current_metadata WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1))
    UNION ALL
    SELECT 'current_metadata', 'between', 'igdb_rating', count(*) FILTER (WHERE igdb_rating IS NOT NULL AND NOT (igdb_rating BETWEEN 0 AND 100)) FROM current_metadata
    UNION ALL
    SELECT 'current_reviews' AS table_name, 'not_null' AS rule, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS violations FROM current_reviews
    UNION ALL
    SELECT 'current_reviews', 'unique', 'appid', (SELECT count(*) FROM (SELECT appid FROM current_reviews WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1))
    UNION ALL
    SELECT 'current_reviews', 'between', 'positive_ratio', count(*) FILTER (WHERE positive_ratio IS NOT NULL AND NOT (positive_ratio BETWEEN 0 AND 100)) FROM current_reviews
    UNION ALL
    SELECT 'game_dimension' AS table_name, 'not_null' AS rule, 'game_key' AS column_name, count(*) FILTER (WHERE game_key IS NULL) AS violations FROM game_dimension
    UNION ALL
    SELECT 'game_dimension' AS table_name, 'not_null' AS rule, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS violations FROM game_dimension
    UNION ALL
    SELECT 'game_dimension' AS table_name, 'not_null' AS rule, 'game_name' AS column_name, count(*) FILTER (WHERE game_name IS NULL) AS violations FROM game_dimension
    UNION ALL
    SELECT 'game_dimension', 'unique', 'game_key', (SELECT count(*) FROM (SELECT game_key FROM game_dimension WHERE game_key IS NOT NULL GROUP BY game_key HAVING count(*) > 1))
    UNION ALL
    SELECT 'game_dimension', 'unique', 'appid', (SELECT count(*) FROM (SELECT appid FROM game_dimension WHERE appid IS NOT NULL GROUP BY appid HAVING count(*) > 1))
    UNION ALL
    SELECT 'game_dimension', 'references', 'appid', (SELECT count(*) FROM game_dimension c WHERE c.appid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_apps p WHERE p.appid = c.appid))
    UNION ALL
    SELECT 'hourly_activity' AS table_name, 'not_null' AS rule, 'game_key' AS column_name, count(*) FILTER (WHERE game_key IS NULL) AS violations FROM hourly_activity
    UNION ALL
    SELECT 'hourly_activity' AS table_name, 'not_null' AS rule, 'measured_at_hour' AS column_name, count(*) FILTER (WHERE measured_at_hour IS NULL) AS violations FROM hourly_activity
    UNION ALL
    SELECT 'hourly_activity' AS table_name, 'not_null' AS rule, 'player_count' AS column_name, count(*) FILTER (WHERE player_count IS NULL) AS violations FROM hourly_activity
    UNION ALL
    SELECT 'hourly_activity', 'unique', 'game_key, measured_at_hour', (SELECT count(*) FROM (SELECT game_key, measured_at_hour FROM hourly_activity WHERE game_key IS NOT NULL OR measured_at_hour IS NOT NULL GROUP BY game_key, measured_at_hour HAVING count(*) > 1))
    UNION ALL
    SELECT 'hourly_activity', 'references', 'game_key', (SELECT count(*) FROM hourly_activity c WHERE c.game_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM game_dimension p WHERE p.game_key = c.game_key))
    UNION ALL
    SELECT 'daily_activity' AS table_name, 'not_null' AS rule, 'peak_players' AS column_name, count(*) FILTER (WHERE peak_players IS NULL) AS violations FROM daily_activity
    UNION ALL
    SELECT 'daily_activity', 'unique', 'game_key, measured_date', (SELECT count(*) FROM (SELECT game_key, measured_date FROM daily_activity WHERE game_key IS NOT NULL OR measured_date IS NOT NULL GROUP BY game_key, measured_date HAVING count(*) > 1))
    UNION ALL
    SELECT 'daily_activity', 'between', 'hours_observed', count(*) FILTER (WHERE hours_observed IS NOT NULL AND NOT (hours_observed BETWEEN 1 AND 24)) FROM daily_activity
)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
