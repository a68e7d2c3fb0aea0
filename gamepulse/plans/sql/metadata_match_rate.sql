-- Share of games with metadata, overall and among watched apps.
WITH watched AS (
    SELECT DISTINCT u.appid FROM watchlist CROSS JOIN UNNEST(appids) AS u(appid) WHERE u.appid IS NOT NULL
), flagged AS (
    SELECT g.has_igdb_match, w.appid IS NOT NULL AS is_watched
    FROM game_dimension g LEFT JOIN watched w ON w.appid = g.appid
), scopes AS (
    SELECT 'all' AS scope, count(*) AS games, count(*) FILTER (WHERE has_igdb_match) AS matched FROM flagged
    UNION ALL
    SELECT 'watched', count(*) FILTER (WHERE is_watched),
           count(*) FILTER (WHERE is_watched AND has_igdb_match) FROM flagged
)
SELECT scope, games, matched, CASE WHEN games > 0 THEN matched / games END AS match_rate FROM scopes
