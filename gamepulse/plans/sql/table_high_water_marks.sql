-- Marks incremental runs cut from.
SELECT 'hourly_readings' AS table_name, '_loaded_at' AS column_name,
       coalesce(max(_loaded_at), TIMESTAMP '1900-01-01 00:00:00') AS mark FROM hourly_readings
UNION ALL
SELECT 'hourly_activity', 'measured_at_hour',
       coalesce(max(measured_at_hour), TIMESTAMP '1900-01-01 00:00:00') FROM hourly_activity
UNION ALL
SELECT 'daily_activity', 'measured_date',
       coalesce(CAST(max(measured_date) AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00') FROM daily_activity
