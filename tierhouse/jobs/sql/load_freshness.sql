-- Each active target's last success, and the failures since.
WITH targets AS (
    SELECT DISTINCT workspace_id, tgt_db || '.' || tgt_table AS target_object FROM load_control
    WHERE sheet IN ('bronze', 'silver', 'gold') AND active_ind = 1 AND target_object IS NOT NULL
), runs AS (
    SELECT *, max(end_time) FILTER (status = 'Success') OVER (PARTITION BY workspace_id, target_object) AS last_success
    FROM (SELECT DISTINCT * FROM load_log) WHERE end_time <= TIMESTAMP '2025-07-01'
)
SELECT workspace_id, target_object, last_success,
    count(*) FILTER (status = 'Failure' AND coalesce(end_time > last_success, true)) AS failures_since,
    CASE WHEN last_success IS NULL THEN 'never' WHEN last_success < TIMESTAMP '2025-06-24' THEN 'stale'
         ELSE 'fresh' END AS freshness
FROM targets LEFT JOIN runs USING (workspace_id, target_object) GROUP BY ALL
