-- How often each hour is a game's peak on fully observed days.
WITH c AS (
    SELECT appid, peak_hour_utc, count(*) AS days
    FROM daily_activity WHERE hours_observed = 24 GROUP BY appid, peak_hour_utc
)
SELECT appid, peak_hour_utc, days, days / sum(days) OVER (PARTITION BY appid) AS share FROM c
