-- Average players in the week before and after each change of a review label.
SELECT c.appid, c.changed_at, c.old_label, c.new_label,
       count(*) FILTER (d.measured_date < CAST(c.changed_at AS DATE)) AS days_before,
       count(*) FILTER (d.measured_date > CAST(c.changed_at AS DATE)) AS days_after,
       avg(d.avg_players) FILTER (d.measured_date < CAST(c.changed_at AS DATE)) AS players_before,
       avg(d.avg_players) FILTER (d.measured_date > CAST(c.changed_at AS DATE)) AS players_after,
       (players_after - players_before) * 100 / NULLIF(players_before, 0) AS change_pct
FROM review_label_changes c
LEFT JOIN daily_activity d ON d.appid = c.appid
    AND abs(date_diff('day', CAST(c.changed_at AS DATE), d.measured_date)) BETWEEN 1 AND 7
GROUP BY ALL
