-- Watched apps with no reading in the 24 hours before 2025-07-01 and their last hour.
WITH watched AS (
    SELECT DISTINCT u.appid FROM watchlist CROSS JOIN UNNEST(appids) AS u(appid) WHERE u.appid IS NOT NULL
), seen AS (
    SELECT appid, max(measured_at_hour) AS last_hour,
           bool_or(measured_at_hour >= TIMESTAMP '2025-06-30 00:00:00') AS recent
    FROM hourly_readings WHERE measured_at_hour < TIMESTAMP '2025-07-01 00:00:00' GROUP BY appid
)
SELECT w.appid, s.last_hour FROM watched w LEFT JOIN seen s ON s.appid = w.appid
WHERE NOT coalesce(s.recent, false)
