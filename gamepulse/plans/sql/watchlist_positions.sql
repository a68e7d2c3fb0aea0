-- Watchlist documents as (document, position, app) rows.
SELECT doc_id, CAST(pos AS INTEGER) AS position, appid
FROM (SELECT doc_id, generate_subscripts(appids, 1) AS pos, unnest(appids) AS appid FROM watchlist)
WHERE appid IS NOT NULL
