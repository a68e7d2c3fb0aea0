-- Type 2 review history from daily runs at 12:00 UTC, 2025-06-01 to 2025-07-05.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-06-01 12:00:00', TIMESTAMP '2025-07-05 12:00:00',
                                  INTERVAL 1 DAY)) AS t
), polls AS (
    SELECT appid, CAST(review_score AS INTEGER) AS review_score, review_score_desc, total_positive,
           total_negative, total_reviews,
           timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS reviews_updated_at,
           timezone('UTC', _loaded_at) AS loaded
    FROM review_polls WHERE appid IS NOT NULL
), cur AS (
    SELECT r.t, p.* FROM runs r JOIN polls p ON p.loaded <= r.t
    QUALIFY row_number() OVER (PARTITION BY r.t, p.appid
                               ORDER BY p.reviews_updated_at DESC NULLS LAST, p.loaded DESC NULLS LAST,
                                        p.total_reviews DESC NULLS LAST) = 1
), seq AS (
    SELECT *, lag(t) OVER w AS prev_t, lag(review_score) OVER w AS ps,
           lag(review_score_desc) OVER w AS pd, lag(total_reviews) OVER w AS pt
    FROM cur WINDOW w AS (PARTITION BY appid ORDER BY t)
), starts AS (
    SELECT * FROM seq
    WHERE prev_t IS NULL OR prev_t <> t - INTERVAL 1 DAY OR ps IS DISTINCT FROM review_score
       OR pd IS DISTINCT FROM review_score_desc OR pt IS DISTINCT FROM total_reviews
)
SELECT appid, review_score, review_score_desc, total_positive, total_negative, total_reviews,
       reviews_updated_at, md5(CAST(appid AS VARCHAR) || '-' || CAST(t AS VARCHAR)) AS scd_id,
       t AS updated_at, t AS valid_from, lead(t) OVER (PARTITION BY appid ORDER BY t) AS valid_to
FROM starts
