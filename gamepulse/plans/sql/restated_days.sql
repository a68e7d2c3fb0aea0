-- Game-days whose figures changed after their publication three hours after the day's end.
WITH valid AS (
    SELECT appid, player_count, timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS measured_at,
           timezone('UTC', _loaded_at) AS loaded, _source_file
    FROM player_readings
    WHERE player_count IS NOT NULL AND result = 1 AND appid IN (SELECT appid FROM game_dimension)
), picked AS (
    SELECT *, 'final' AS kind FROM valid
    UNION ALL
    SELECT *, 'published' FROM valid WHERE loaded < date_trunc('day', measured_at) + INTERVAL 27 HOUR
), hours AS (
    SELECT * FROM picked
    QUALIFY row_number() OVER (PARTITION BY kind, appid, date_trunc('hour', measured_at)
                               ORDER BY measured_at DESC, player_count DESC, loaded DESC, _source_file DESC) = 1
), days AS (
    SELECT kind, appid, CAST(measured_at AS DATE) AS measured_date, count(*) AS hours, max(player_count) AS peak,
           round(avg(player_count), 0) AS mean
    FROM hours GROUP BY ALL
)
SELECT f.appid, f.measured_date, p.hours AS hours_published, f.hours AS hours_final, p.peak AS peak_published,
       f.peak AS peak_final, p.mean AS avg_published, f.mean AS avg_final
FROM days f
LEFT JOIN days p ON p.appid = f.appid AND p.measured_date = f.measured_date AND p.kind = 'published'
WHERE f.kind = 'final'
  AND (p.hours IS DISTINCT FROM f.hours OR p.peak IS DISTINCT FROM f.peak OR p.mean IS DISTINCT FROM f.mean)
