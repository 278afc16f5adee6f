-- The erp tables with their columns and model names.
WITH tables AS (
    SELECT workspace_id, table_name, string_split(lower(table_name), '__')[1] AS source_name,
        coalesce(string_split(lower(table_name), '__')[2], lower(table_name)) AS entity,
        string_agg(lower(column_name), ',' ORDER BY ordinal) AS column_names
    FROM column_catalog WHERE table_schema = 'source' AND starts_with(lower(table_name), 'erp_') GROUP BY ALL
)
SELECT *, 'stg_' || source_name || '__' || entity AS staging_model,
    CASE WHEN count(DISTINCT source_name) OVER (PARTITION BY workspace_id, entity) > 1
         THEN 'int_erp__' || entity || '_all' END AS union_model
FROM tables
