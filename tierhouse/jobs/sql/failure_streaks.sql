-- Failures grouped by how many successes of their table came before them.
WITH runs AS (
    SELECT *, count(*) FILTER (status = 'Success') OVER (PARTITION BY workspace_id, target_object
        ORDER BY start_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
    FROM (SELECT DISTINCT * FROM load_log) WHERE target_object IS NOT NULL AND status IN ('Success', 'Failure')
)
SELECT first(run_id ORDER BY start_time, run_id) AS first_run_id, workspace_id, target_object,
    min(start_time) AS started_at, first(error_class ORDER BY start_time, run_id) AS error_class,
    count(*) FILTER (status = 'Failure') AS failures, max(end_time) FILTER (status = 'Success') AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_seconds
FROM runs GROUP BY workspace_id, target_object, streak HAVING failures > 0
