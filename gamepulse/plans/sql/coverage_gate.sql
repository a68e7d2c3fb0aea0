-- Distinct hours and games in the hourly fact from 24 hours before 2025-07-01 on.
SELECT count(DISTINCT measured_at_hour) AS hours_loaded, count(DISTINCT appid) AS games,
       count(DISTINCT measured_at_hour) >= 20 AS passed
FROM hourly_activity
WHERE measured_at_hour >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 24 HOUR
