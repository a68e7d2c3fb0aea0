-- Fields that a source began or ceased to fill from one landing day to the next.
WITH days AS (
    SELECT 'player_readings' AS source, * FROM (
        UNPIVOT (SELECT dt, count(*) AS row_count,
               count(appid) AS appid,
               count(player_count) AS player_count,
               count(result) AS result,
               count(NULLIF(_ingested_at, '')) AS _ingested_at
        FROM player_readings GROUP BY dt) ON * EXCLUDE (dt, row_count) INTO NAME column_name VALUE filled)
    UNION ALL BY NAME
    SELECT 'app_catalog' AS source, * FROM (
        UNPIVOT (SELECT dt, count(*) AS row_count,
               count(appid) AS appid,
               count(NULLIF(name, '')) AS name,
               count(NULLIF(_ingested_at, '')) AS _ingested_at
        FROM app_catalog GROUP BY dt) ON * EXCLUDE (dt, row_count) INTO NAME column_name VALUE filled)
    UNION ALL BY NAME
    SELECT 'review_polls' AS source, * FROM (
        UNPIVOT (SELECT dt, count(*) AS row_count,
               count(appid) AS appid,
               count(review_score) AS review_score,
               count(NULLIF(review_score_desc, '')) AS review_score_desc,
               count(total_positive) AS total_positive,
               count(total_negative) AS total_negative,
               count(total_reviews) AS total_reviews,
               count(NULLIF(_ingested_at, '')) AS _ingested_at
        FROM review_polls GROUP BY dt) ON * EXCLUDE (dt, row_count) INTO NAME column_name VALUE filled)
    UNION ALL BY NAME
    SELECT 'game_metadata' AS source, * FROM (
        UNPIVOT (SELECT dt, count(*) AS row_count,
               count(steam_appid) AS steam_appid,
               count(igdb_id) AS igdb_id,
               count(NULLIF(name, '')) AS name,
               count(NULLIF(slug, '')) AS slug,
               count(first_release_date) AS first_release_date,
               count(total_rating) AS total_rating,
               count(total_rating_count) AS total_rating_count,
               count(*) FILTER (len(genres) > 0) AS genres,
               count(*) FILTER (len(developers) > 0) AS developers,
               count(*) FILTER (len(publishers) > 0) AS publishers,
               count(NULLIF(_ingested_at, '')) AS _ingested_at,
               count(NULLIF(summary, '')) AS summary
        FROM game_metadata GROUP BY dt) ON * EXCLUDE (dt, row_count) INTO NAME column_name VALUE filled)
), compared AS (
    SELECT *, lag(filled) OVER w AS before, lag(dt) OVER w AS previous_dt
    FROM days WINDOW w AS (PARTITION BY source, column_name ORDER BY dt)
)
SELECT source, column_name, dt, previous_dt, CASE WHEN filled > 0 THEN 'appeared' ELSE 'vanished' END AS change,
       row_count, filled
FROM compared WHERE (filled > 0) <> (before > 0)
