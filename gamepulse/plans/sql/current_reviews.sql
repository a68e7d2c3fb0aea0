-- Newest review totals per app; positive ratio rounded half away from zero.
WITH polls AS (
    SELECT appid, CAST(review_score AS INTEGER) AS review_score, review_score_desc,
           total_positive, total_negative, total_reviews,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS reviews_updated_at,
           _loaded_at
    FROM review_polls
    WHERE appid IS NOT NULL
)
SELECT appid, review_score, review_score_desc, total_positive, total_negative, total_reviews,
       CASE WHEN total_reviews > 0 THEN CAST(CAST(
           sign(total_positive) * ((abs(total_positive) * 20000 + total_reviews)
                                   // (2 * total_reviews)) AS DOUBLE) / 100 AS DECIMAL(27, 2))
       END AS positive_ratio,
       reviews_updated_at
FROM polls
QUALIFY row_number() OVER (
    PARTITION BY appid
    ORDER BY reviews_updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST,
             total_reviews DESC NULLS LAST) = 1
