-- Review-summary rows of accepted captures for watched apps.
WITH watched AS (
    SELECT DISTINCT u.appid FROM watchlist CROSS JOIN UNNEST(appids) AS u(appid) WHERE u.appid IS NOT NULL
), ok AS (
    SELECT request_key, _ingested_at,
           CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END AS payload
    FROM api_captures
    WHERE endpoint = 'reviews' AND status = 200 AND (body IS NULL OR body = '' OR json_valid(body))
)
SELECT request_key AS appid,
       TRY_CAST(json_extract_string(payload, '$.query_summary.review_score') AS BIGINT) AS review_score,
       json_extract_string(payload, '$.query_summary.review_score_desc') AS review_score_desc,
       TRY_CAST(json_extract_string(payload, '$.query_summary.total_positive') AS BIGINT) AS total_positive,
       TRY_CAST(json_extract_string(payload, '$.query_summary.total_negative') AS BIGINT) AS total_negative,
       TRY_CAST(json_extract_string(payload, '$.query_summary.total_reviews') AS BIGINT) AS total_reviews,
       _ingested_at
FROM ok WHERE request_key IN (SELECT appid FROM watched)
