-- Known rows follow the upstream active flag; new ones read the bronze target and get a rewritten name.
WITH target AS (
    SELECT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'silver'
), source AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (sheet) FROM load_control WHERE sheet = 'bronze')
    WHERE control_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY workspace_id, control_key) = 1
)
SELECT t.* EXCLUDE (loader) REPLACE (if(s.workspace_id IS NULL, t.active_ind, s.active_ind) AS active_ind)
FROM target t LEFT JOIN source s ON t.workspace_id = s.workspace_id AND t.control_key = s.control_key
UNION ALL
SELECT * EXCLUDE (loader) REPLACE (
    tgt_db AS src_db, tgt_schema AS src_schema, tgt_table AS src_table, 'SilverData' AS tgt_db, 'dbo' AS tgt_schema,
    CASE WHEN src_system = 'MKT' THEN tgt_table
         WHEN contains(lower(tgt_table), 'pmx_fact') THEN regexp_replace(tgt_table, 'PMX_Fact', 'pmx_fact_', 'gi')
         ELSE regexp_replace(tgt_table, 'PMX_Dim', 'pmx_dim_', 'gi') END AS tgt_table)
FROM source ANTI JOIN target USING (workspace_id, control_key)
