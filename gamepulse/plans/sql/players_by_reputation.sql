-- Each day's players under every review label, as the labels stood at each hour.
WITH labelled AS (
    SELECT h.measured_date, h.appid, h.player_count, coalesce(r.review_score_desc, '(none)') AS label
    FROM hourly_activity h
    LEFT JOIN review_history r ON r.appid = h.appid AND r.valid_from <= h.measured_at_hour
        AND (r.valid_to IS NULL OR r.valid_to > h.measured_at_hour)
)
SELECT measured_date, label, count(DISTINCT appid) AS games, count(*) AS game_hours,
       CAST(sum(player_count) AS BIGINT) AS player_hours,
       CAST(sum(player_count) AS DOUBLE) / NULLIF(sum(CAST(sum(player_count) AS DOUBLE)) OVER (PARTITION BY measured_date), 0) AS share
FROM labelled GROUP BY measured_date, label
