-- Hourly readings loaded more than 48 hours after their hour.
SELECT appid, measured_at_hour, _loaded_at,
       CAST(floor((epoch_us(_loaded_at) - epoch_us(measured_at_hour)) / 3600000000) AS BIGINT) AS delay_hours
FROM hourly_readings
WHERE _loaded_at > measured_at_hour + INTERVAL 48 HOUR
