-- What happens to each source column, and where it ends up.
WITH planned AS (
    SELECT workspace_id, table_name, ordinal, column_name,
        CASE WHEN is_alias THEN 'drop'
             WHEN lower(data_type) IN ('timestamp', 'sql_variant', 'xml', 'hierarchyid', 'geometry', 'geography')
                 THEN 'drop'
             WHEN lower(data_type) IN ('binary', 'varbinary') THEN 'hex'
             WHEN lower(data_type) IN ('text', 'ntext') THEN 'string'
             WHEN lower(data_type) = 'image' THEN 'bytes'
             ELSE 'keep' END AS action
    FROM column_catalog WHERE table_schema = 'source'
)
SELECT *,
    CASE action WHEN 'drop' THEN NULL WHEN 'hex' THEN column_name || '_Hex' ELSE column_name END AS output_name,
    CASE WHEN action <> 'drop'
         THEN row_number() OVER (PARTITION BY workspace_id, table_name, action = 'drop' ORDER BY ordinal)
    END AS output_position
FROM planned
