-- Player-count rows of accepted captures for watched apps.
WITH watched AS (
    SELECT DISTINCT u.appid FROM watchlist CROSS JOIN UNNEST(appids) AS u(appid) WHERE u.appid IS NOT NULL
), ok AS (
    SELECT request_key, _ingested_at,
           CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END AS payload
    FROM api_captures
    WHERE endpoint = 'players' AND status = 200 AND (body IS NULL OR body = '' OR json_valid(body))
)
SELECT request_key AS appid,
       TRY_CAST(json_extract_string(payload, '$.response.player_count') AS BIGINT) AS player_count,
       TRY_CAST(json_extract_string(payload, '$.response.result') AS BIGINT) AS result,
       _ingested_at
FROM ok WHERE request_key IN (SELECT appid FROM watched)
