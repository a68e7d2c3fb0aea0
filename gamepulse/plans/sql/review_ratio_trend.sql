-- Daily positive ratio per app from its last poll of the day, with the change.
WITH polls AS (
    SELECT appid, total_positive, total_reviews, _loaded_at,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS polled_at
    FROM review_polls WHERE appid IS NOT NULL
), daily AS (
    SELECT appid, CAST(polled_at AS DATE) AS poll_date, total_positive, total_reviews
    FROM polls
    QUALIFY row_number() OVER (PARTITION BY appid, CAST(polled_at AS DATE)
                               ORDER BY polled_at DESC, _loaded_at DESC, total_reviews DESC NULLS LAST) = 1
), ratio AS (
    SELECT appid, poll_date, total_reviews,
           CASE WHEN total_reviews > 0 THEN CAST(CAST(
               sign(total_positive) * ((abs(total_positive) * 20000 + total_reviews) // (2 * total_reviews))
               AS DOUBLE) / 100 AS DECIMAL(27, 2)) END AS ratio
    FROM daily
)
SELECT appid, poll_date, total_reviews, ratio,
       CAST(ratio - lag(ratio) OVER (PARTITION BY appid ORDER BY poll_date) AS DECIMAL(28, 2)) AS ratio_change
FROM ratio
