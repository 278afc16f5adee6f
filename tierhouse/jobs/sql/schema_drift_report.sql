-- Staging and gold columns compared by name, for tables on both sides.
WITH paired AS (
    SELECT * FROM column_catalog WHERE table_schema IN ('gold', 'staging')
    QUALIFY count(DISTINCT table_schema) OVER (PARTITION BY workspace_id, table_name) = 2
        AND ordinal = min(ordinal) OVER (PARTITION BY workspace_id, table_name, table_schema, column_name)
)
SELECT workspace_id, table_name, column_name,
    CASE WHEN g.ordinal IS NULL THEN 'added' WHEN s.ordinal IS NULL THEN 'removed'
         WHEN s.data_type <> g.data_type THEN 'retyped' WHEN s.ordinal <> g.ordinal THEN 'moved' END AS drift,
    s.data_type AS staging_type, g.data_type AS gold_type, s.ordinal AS staging_ordinal, g.ordinal AS gold_ordinal
FROM (SELECT * FROM paired WHERE table_schema = 'staging') s
FULL JOIN (SELECT * FROM paired WHERE table_schema = 'gold') g USING (workspace_id, table_name, column_name)
WHERE drift IS NOT NULL
