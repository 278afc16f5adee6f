-- Tables that a cycle reaches are blocked; the others get the length of the longest path to them.
WITH RECURSIVE links AS (
    SELECT DISTINCT workspace_id, source_object AS source, target_object AS target FROM load_log
    WHERE source_object IS NOT NULL AND target_object IS NOT NULL
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.workspace_id, r.source, l.target
    FROM reach r JOIN links l ON l.workspace_id = r.workspace_id AND l.source = r.target
), blocked AS (
    SELECT workspace_id, target FROM reach
    SEMI JOIN (SELECT * FROM reach WHERE source = target) USING (workspace_id, source)
), objects AS (
    SELECT workspace_id, source AS target FROM links UNION SELECT workspace_id, target FROM links
), depths AS (
    SELECT *, 0 AS depth FROM objects ANTI JOIN blocked USING (workspace_id, target)
    UNION
    SELECT l.workspace_id, l.target, depth + 1
    FROM depths d JOIN (SELECT * FROM links ANTI JOIN blocked USING (workspace_id, target)) l
        ON l.workspace_id = d.workspace_id AND l.source = d.target
)
SELECT workspace_id, target AS object_name, max(depth) AS level, max(depth) IS NULL AS blocked
FROM objects LEFT JOIN depths USING (workspace_id, target) GROUP BY ALL
