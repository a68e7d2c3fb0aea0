-- One row per metadata link with a non-empty game and a watched integer uid.
WITH watched AS (
    SELECT DISTINCT u.appid FROM watchlist CROSS JOIN UNNEST(appids) AS u(appid) WHERE u.appid IS NOT NULL
), ok AS (
    SELECT _ingested_at, CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END AS payload
    FROM api_captures
    WHERE endpoint = 'metadata' AND status = 200 AND (body IS NULL OR body = '' OR json_valid(body))
), links AS (
    SELECT unnest(CAST(payload AS JSON[])) AS link FROM ok WHERE json_type(payload) = 'ARRAY'
), parsed AS (
    SELECT json_extract_string(link, '$.uid') AS uid, json_extract(link, '$.game') AS game FROM links
), kept AS (
    SELECT TRY_CAST(regexp_extract(uid, '[+-]?[0-9]+') AS BIGINT) AS steam_appid, game
    FROM parsed
    WHERE regexp_matches(uid, '^\s*[+-]?[0-9]+\s*$')
      AND json_type(game) = 'OBJECT' AND len(json_keys(game)) > 0
)
SELECT steam_appid,
       TRY_CAST(json_extract_string(game, '$.id') AS BIGINT) AS igdb_id,
       json_extract_string(game, '$.name') AS name,
       json_extract_string(game, '$.slug') AS slug,
       TRY_CAST(json_extract_string(game, '$.first_release_date') AS BIGINT) AS first_release_date,
       TRY_CAST(json_extract_string(game, '$.total_rating') AS DOUBLE) AS total_rating,
       TRY_CAST(json_extract_string(game, '$.total_rating_count') AS BIGINT) AS total_rating_count,
       coalesce(list_transform(CAST(json_extract(game, '$.genres') AS JSON[]),
                               lambda x: json_extract_string(x, '$.name')), []) AS genres,
       coalesce(list_transform(list_filter(CAST(json_extract(game, '$.involved_companies') AS JSON[]),
                                           lambda x: coalesce(TRY_CAST(json_extract_string(x, '$.developer') AS BOOLEAN), false)
                                                AND json_extract_string(x, '$.company') IS NOT NULL),
                               lambda x: json_extract_string(x, '$.company.name')), []) AS developers,
       coalesce(list_transform(list_filter(CAST(json_extract(game, '$.involved_companies') AS JSON[]),
                                           lambda x: coalesce(TRY_CAST(json_extract_string(x, '$.publisher') AS BOOLEAN), false)
                                                AND json_extract_string(x, '$.company') IS NOT NULL),
                               lambda x: json_extract_string(x, '$.company.name')), []) AS publishers,
       (SELECT min(_ingested_at) FROM ok) AS _ingested_at
FROM kept
WHERE steam_appid IN (SELECT appid FROM watched)
