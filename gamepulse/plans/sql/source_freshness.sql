-- Freshness grade of readings and catalog loads at 2025-07-01 00:00 UTC.
WITH newest AS (
    SELECT 'player_readings' AS source, max(timezone('UTC', _loaded_at)) AS max_loaded_at, 10800 AS warn_s, 43200 AS error_s
    FROM player_readings WHERE timezone('UTC', _loaded_at) <= TIMESTAMP '2025-07-01 00:00:00'
    UNION ALL
    SELECT 'app_catalog', max(timezone('UTC', _loaded_at)), 172800, 604800
    FROM app_catalog WHERE timezone('UTC', _loaded_at) <= TIMESTAMP '2025-07-01 00:00:00'
), aged AS (
    SELECT source, max_loaded_at, warn_s, error_s,
           CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT) AS age_seconds
    FROM newest
)
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > error_s THEN 'error'
            WHEN age_seconds > warn_s THEN 'warn' ELSE 'pass' END AS status
FROM aged
