-- Apps with hourly readings but no current catalog entry.
SELECT h.appid, count(*) AS hours, min(measured_at_hour) AS first_hour, max(measured_at_hour) AS last_hour
FROM hourly_readings h
WHERE NOT EXISTS (SELECT 1 FROM current_apps a WHERE a.appid = h.appid)
GROUP BY h.appid
