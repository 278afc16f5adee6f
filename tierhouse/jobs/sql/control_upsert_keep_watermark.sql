-- The upload merged on trimmed keys; matched rows keep their own watermark.
WITH target AS (
    SELECT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'bronze'
), source AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'bronze_upload')
    WHERE control_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY workspace_id, trim(control_key, ' ')) = 1
)
SELECT s.* EXCLUDE (loader) REPLACE (if(t.workspace_id IS NULL, s.last_extract, t.last_extract) AS last_extract)
FROM source s
LEFT JOIN target t ON t.workspace_id = s.workspace_id AND trim(t.control_key, ' ') = trim(s.control_key, ' ')
UNION ALL
SELECT t.* EXCLUDE (loader)
FROM target t
ANTI JOIN source s ON t.workspace_id = s.workspace_id AND trim(t.control_key, ' ') = trim(s.control_key, ' ')
