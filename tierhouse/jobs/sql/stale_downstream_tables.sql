-- Every simple path from a failed table, reduced to the shortest per table reached.
WITH RECURSIVE links AS (
    SELECT DISTINCT workspace_id, source_object, target_object FROM load_log WHERE target_object IS NOT NULL
), latest AS (
    SELECT * FROM load_log WHERE target_object IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, target_object ORDER BY end_time DESC, run_id DESC) = 1
), walks AS (
    SELECT workspace_id, [target_object] AS path FROM latest WHERE status = 'Failure'
    UNION ALL
    SELECT w.workspace_id, list_append(path, target_object)
    FROM walks w JOIN links l ON l.workspace_id = w.workspace_id AND l.source_object = path[-1]
    WHERE NOT list_contains(path, target_object)
)
SELECT workspace_id, path[1] AS failed_object, path[-1] AS downstream_object, min(len(path) - 1) AS hops
FROM walks WHERE len(path) > 1 GROUP BY ALL
