-- Newest store name per app; blank newest names drop the app.
WITH named AS (
    SELECT appid, NULLIF(trim(name, ' '), '') AS app_name,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS catalog_updated_at,
           _loaded_at
    FROM app_catalog
    WHERE appid IS NOT NULL
)
SELECT appid, app_name, catalog_updated_at
FROM named
QUALIFY row_number() OVER (
    PARTITION BY appid
    ORDER BY catalog_updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST,
             app_name DESC NULLS LAST) = 1
    AND app_name IS NOT NULL
