-- Reviews gained between an app's polled days, next to its average players that day.
WITH polls AS (
    SELECT appid, total_reviews, _loaded_at,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS polled_at
    FROM review_polls WHERE appid IS NOT NULL
), picks AS (
    SELECT appid, CAST(polled_at AS DATE) AS poll_date, total_reviews
    FROM polls
    QUALIFY row_number() OVER (PARTITION BY appid, CAST(polled_at AS DATE)
                               ORDER BY polled_at DESC, _loaded_at DESC, total_reviews DESC NULLS LAST) = 1
), gained AS (
    SELECT appid, poll_date, total_reviews,
           total_reviews - lag(total_reviews) OVER w AS reviews_gained,
           CAST(poll_date - lag(poll_date) OVER w AS INTEGER) AS days_since_prev
    FROM picks WINDOW w AS (PARTITION BY appid ORDER BY poll_date)
)
SELECT g.appid, g.poll_date, g.total_reviews, g.reviews_gained, g.days_since_prev, d.avg_players,
       CASE WHEN d.avg_players > 0 THEN round(g.reviews_gained * 1000 / d.avg_players, 4) END
           AS reviews_per_1k_players
FROM gained g
LEFT JOIN daily_activity d ON d.appid = g.appid AND d.measured_date = g.poll_date
