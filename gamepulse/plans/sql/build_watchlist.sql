-- Ordered, duplicate-free watchlist: chart ids, then the studios' first 100 games' store ids.
WITH ok AS (
    SELECT *, CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END AS payload
    FROM api_captures
    WHERE endpoint IN ('chart', 'company_games') AND status = 200
      AND (body IS NULL OR body = '' OR json_valid(body))
), chart_ranks AS (
    SELECT _ingested_at, capture_id, CAST(json_extract(payload, '$.response.ranks') AS JSON[]) AS ranks
    FROM ok WHERE endpoint = 'chart'
), chart AS (
    SELECT TRY_CAST(json_extract_string(r, '$.appid') AS BIGINT) AS appid, 0 AS prio,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS t, capture_id AS k1, pos AS k2, 0 AS k3, 0 AS k4
    FROM (SELECT _ingested_at, capture_id, unnest(ranks) AS r, generate_subscripts(ranks, 1) AS pos FROM chart_ranks)
    WHERE json_extract_string(r, '$.appid') IS NOT NULL
), games AS (
    SELECT request_order, capture_id, g, pos
    FROM (SELECT request_order, capture_id, unnest(CAST(payload AS JSON[])) AS g,
                 generate_subscripts(CAST(payload AS JSON[]), 1) AS pos
          FROM ok WHERE endpoint = 'company_games' AND json_type(payload) = 'ARRAY')
    WHERE pos <= 100
), entries AS (
    SELECT request_order, capture_id, pos, e, entry
    FROM (SELECT request_order, capture_id, pos,
                 unnest(CAST(json_extract(g, '$.game.external_games') AS JSON[])) AS e,
                 generate_subscripts(CAST(json_extract(g, '$.game.external_games') AS JSON[]), 1) AS entry
          FROM games)
), studio AS (
    SELECT TRY_CAST(regexp_extract(json_extract_string(e, '$.uid'), '[+-]?[0-9]+') AS BIGINT) AS appid, 1 AS prio,
           CAST(NULL AS TIMESTAMP) AS t, request_order AS k1, capture_id AS k2, pos AS k3, entry AS k4
    FROM entries
    WHERE TRY_CAST(json_extract_string(e, '$.external_game_source') AS INTEGER) = 1
      AND regexp_matches(json_extract_string(e, '$.uid'), '^\s*[+-]?[0-9]+\s*$')
), firsts AS (
    SELECT * FROM (SELECT * FROM chart UNION ALL SELECT * FROM studio)
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY prio, t, k1, k2, k3, k4) = 1
)
SELECT appid, row_number() OVER (ORDER BY prio, t, k1, k2, k3, k4) AS position FROM firsts
