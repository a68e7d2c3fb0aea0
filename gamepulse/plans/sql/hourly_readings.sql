-- Last valid reading per app and clock hour, by event time.
WITH valid AS (
    SELECT appid, player_count, CAST(result AS INTEGER) AS api_result_code,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS measured_at,
           _source_file, timezone('UTC', _loaded_at) AS _loaded_at
    FROM player_readings
    WHERE appid IS NOT NULL AND player_count IS NOT NULL AND result = 1
)
SELECT appid, player_count, api_result_code, measured_at,
       date_trunc('hour', measured_at) AS measured_at_hour,
       CAST(measured_at AS DATE) AS measured_date, _source_file, _loaded_at
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY appid, date_trunc('hour', measured_at)
    ORDER BY measured_at DESC, player_count DESC, _loaded_at DESC, _source_file DESC) = 1
