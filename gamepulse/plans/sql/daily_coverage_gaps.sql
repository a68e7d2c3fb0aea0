-- Game-days with fewer than 24 observed hours.
SELECT game_key, appid, measured_date, hours_observed, 24 - hours_observed AS missing_hours
FROM daily_activity WHERE hours_observed <> 24
