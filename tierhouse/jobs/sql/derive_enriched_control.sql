-- Known rows follow the upstream active flag; new ones are derived from the extraction rows.
WITH target AS (
    SELECT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'enriched'
), source AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'bronze')
    WHERE control_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY workspace_id, control_key) = 1
)
SELECT t.* EXCLUDE (last_extract, loader) REPLACE (if(s.workspace_id IS NULL, t.active_ind, s.active_ind) AS active_ind)
FROM target t LEFT JOIN source s ON t.workspace_id = s.workspace_id AND t.control_key = s.control_key
UNION ALL
SELECT * EXCLUDE (last_extract, loader) REPLACE (
    CASE src_system WHEN 'sf' THEN 'SF_TABLES' WHEN 'ns' THEN 'NS_TABLES' ELSE src_system END AS load_group,
    tgt_db AS src_db, tgt_table AS src_table, 'Enriched_Lakehouse' AS tgt_db, 0 AS incremental_ind,
    last_extract AS incremental_field)
FROM source ANTI JOIN target USING (workspace_id, control_key)
