-- Games by the week of their first observed day and how many are seen again later;
-- NULL where the cohort's youngest game has not been observable for that long.
WITH spans AS (
    SELECT appid, min(measured_date) AS first_date, max(measured_date) AS last_date
    FROM daily_activity GROUP BY appid
), cohorts AS (
    SELECT CAST(date_trunc('week', first_date) AS DATE) AS cohort_week, count(*) AS games,
           (SELECT max(last_date) FROM spans) - max(first_date) AS known_days,
           count(*) FILTER (WHERE last_date - first_date >= 1) AS after_1d,
           count(*) FILTER (WHERE last_date - first_date >= 7) AS after_7d,
           count(*) FILTER (WHERE last_date - first_date >= 14) AS after_14d
    FROM spans GROUP BY 1
)
SELECT cohort_week, games,
       CASE WHEN known_days >= 1 THEN after_1d END AS active_after_1d,
       CASE WHEN known_days >= 7 THEN after_7d END AS active_after_7d,
       CASE WHEN known_days >= 14 THEN after_14d END AS active_after_14d,
       CASE WHEN known_days >= 7 THEN after_7d / games END AS share_after_7d
FROM cohorts
