-- One row per current catalog app with metadata and reviews attached.
SELECT md5(CAST(a.appid AS VARCHAR)) AS game_key, a.appid,
       coalesce(m.game_name, a.app_name) AS game_name, a.app_name AS steam_name,
       m.igdb_id, m.release_date, m.igdb_rating, m.igdb_rating_count,
       m.genres, m.developers, m.publishers,
       r.review_score_desc, r.total_reviews, r.positive_ratio,
       m.igdb_id IS NOT NULL AS has_igdb_match,
       TIMESTAMP '2025-07-01 00:00:00' AS updated_at
FROM current_apps a
LEFT JOIN current_metadata m ON m.appid = a.appid
LEFT JOIN current_reviews r ON r.appid = a.appid
