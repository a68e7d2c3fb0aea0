-- Row count per expected bronze table.
SELECT 'steam_player_counts' AS table_name, true AS present, count(*) AS row_count FROM player_readings
UNION ALL SELECT 'steam_app_list', true, count(*) FROM app_catalog
UNION ALL SELECT 'steam_review_summary', true, count(*) FROM review_polls
UNION ALL SELECT 'igdb_games', true, count(*) FROM game_metadata
