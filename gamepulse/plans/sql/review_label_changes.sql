-- Versions whose review label differs from the previous version's.
WITH v AS (
    SELECT appid, valid_from, review_score_desc,
           lag(review_score_desc) OVER (PARTITION BY appid ORDER BY valid_from) AS old_label,
           row_number() OVER (PARTITION BY appid ORDER BY valid_from) AS n
    FROM review_history
)
SELECT appid, valid_from AS changed_at, old_label, review_score_desc AS new_label
FROM v WHERE n > 1 AND old_label IS DISTINCT FROM review_score_desc
