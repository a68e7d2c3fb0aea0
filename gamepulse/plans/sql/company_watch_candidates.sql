-- Store ids of tracked studios' games: first 100 qualifying links per studio.
WITH q AS (
    SELECT * FROM company_links
    WHERE company IN (SELECT company_id FROM studios) AND (developer OR publisher)
      AND len(list_filter(game.external_games, lambda e: e.external_game_source = 1)) > 0
), kept AS (
    SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY company ORDER BY position) <= 100
), entries AS (
    SELECT company, link_id, unnest(game.external_games) AS e,
           generate_subscripts(game.external_games, 1) AS entry
    FROM kept
)
SELECT company, link_id, CAST(entry AS INTEGER) AS entry,
       TRY_CAST(regexp_extract(e.uid, '[+-]?[0-9]+') AS BIGINT) AS appid
FROM entries
WHERE e.external_game_source = 1 AND regexp_matches(e.uid, '^\s*[+-]?[0-9]+\s*$')
