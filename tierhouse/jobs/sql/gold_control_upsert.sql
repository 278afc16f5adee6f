-- Each sound uploaded row once per target row that it matches, or once if none; other target rows as they were.
WITH target AS (
    SELECT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'gold'
), source AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'gold_upload')
    WHERE control_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY workspace_id, control_key) = 1
)
SELECT source.* FROM source LEFT JOIN target USING (workspace_id, control_key)
UNION ALL
SELECT * FROM target ANTI JOIN source USING (workspace_id, control_key)
