-- Per source and load day, rows that came more than 24 and 48 hours after their event time.
WITH loads AS (
    SELECT 'player_readings' AS source, _loaded_at, _ingested_at FROM player_readings
    UNION ALL SELECT 'app_catalog', _loaded_at, _ingested_at FROM app_catalog
    UNION ALL SELECT 'review_polls', _loaded_at, _ingested_at FROM review_polls
    UNION ALL SELECT 'game_metadata', _loaded_at, _ingested_at FROM game_metadata
), delays AS (
    SELECT source, CAST(timezone('UTC', _loaded_at) AS DATE) AS load_date,
           epoch_us(_loaded_at) - epoch_us(CAST(_ingested_at AS TIMESTAMPTZ)) AS delay
    FROM loads
)
SELECT source, load_date, count(*) AS row_count, count(*) FILTER (delay > 86400000000) AS late_24h,
       count(*) FILTER (delay > 172800000000) AS late_48h, late_24h / row_count AS share_24h, late_48h / row_count AS share_48h
FROM delays GROUP BY source, load_date
