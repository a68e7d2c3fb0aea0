-- Versions of each app's store name over the catalog runs that list it.
WITH runs AS (
    SELECT appid, timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS run_at,
           NULLIF(trim(name, ' '), '') AS name, _source_file
    FROM app_catalog
    QUALIFY row_number() OVER (PARTITION BY appid, CAST(_ingested_at AS TIMESTAMPTZ)
                               ORDER BY _loaded_at DESC, NULLIF(trim(name, ' '), '') DESC NULLS LAST, _source_file DESC) = 1
), compared AS (
    SELECT *, lag(name) OVER w AS last_name, row_number() OVER w AS n
    FROM runs WINDOW w AS (PARTITION BY appid ORDER BY run_at)
)
SELECT appid, CAST(row_number() OVER w AS INTEGER) AS version, name, run_at AS valid_from,
       lead(run_at) OVER w AS valid_to, _source_file AS source_file
FROM compared WHERE n = 1 OR name IS DISTINCT FROM last_name
WINDOW w AS (PARTITION BY appid ORDER BY run_at)
