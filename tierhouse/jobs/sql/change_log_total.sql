-- The change-log estimates summed per workspace.
WITH tables AS (
    SELECT workspace_id, folder, coalesce(sum(row_count), 0)::BIGINT AS row_count
    FROM lake_files WHERE listing = 'manifest' GROUP BY ALL
)
SELECT workspace_id, count(*) AS table_count, sum(row_count // 100)::BIGINT AS total_daily_change_rows,
    sum(row_count / 100 * 200 * 2 / 1048576) AS total_log_growth_mb
FROM tables GROUP BY workspace_id
