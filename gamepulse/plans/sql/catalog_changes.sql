-- Apps added, removed and renamed between consecutive catalog runs.
WITH per_run AS (
    SELECT timezone('UTC', CAST(_ingested_at AS TIMESTAMPTZ)) AS run_at, appid,
           max(NULLIF(trim(name, ' '), '')) AS name
    FROM app_catalog WHERE appid IS NOT NULL GROUP BY 1, 2
), runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS run_no FROM (SELECT DISTINCT run_at FROM per_run)
), numbered AS (
    SELECT p.*, r.run_no FROM per_run p JOIN runs r USING (run_at)
), pairs AS (
    SELECT coalesce(n.run_no, o.run_no + 1) AS run_no, coalesce(n.appid, o.appid) AS appid,
           o.name AS old_name, n.name AS new_name, o.appid IS NOT NULL AS in_old, n.appid IS NOT NULL AS in_new
    FROM numbered n FULL OUTER JOIN numbered o ON n.run_no = o.run_no + 1 AND n.appid = o.appid
), labelled AS (
    SELECT r.run_at, p.appid,
           CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                WHEN old_name IS DISTINCT FROM new_name THEN 'renamed' END AS change,
           old_name, new_name
    FROM pairs p JOIN runs r ON r.run_no = p.run_no
    WHERE p.run_no > 1
)
SELECT run_at, appid, change,
       CASE WHEN change <> 'added' THEN old_name END AS old_name,
       CASE WHEN change <> 'removed' THEN new_name END AS new_name
FROM labelled WHERE change IS NOT NULL
