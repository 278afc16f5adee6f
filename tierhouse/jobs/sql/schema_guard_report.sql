-- Staging and gold column names compared position by position.
WITH positions AS (
    SELECT workspace_id, table_name, ordinal,
        max(column_name) FILTER (table_schema = 'gold') AS gold,
        max(column_name) FILTER (table_schema = 'staging') AS staging
    FROM column_catalog WHERE table_schema IN ('gold', 'staging') GROUP BY ALL
)
SELECT workspace_id, table_name, count(gold) AS target_columns, count(staging) AS staging_columns,
    count(*) FILTER (gold IS DISTINCT FROM staging) AS mismatches,
    CASE WHEN target_columns = 0 THEN 'first_run' WHEN staging_columns = 0 THEN 'no_staging'
         WHEN mismatches = 0 THEN 'ok' ELSE 'mismatch' END AS verdict
FROM positions GROUP BY workspace_id, table_name
