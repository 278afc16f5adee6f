-- One percent of each table a day, at 200 bytes a row and twice that in the log.
WITH tables AS (
    SELECT workspace_id, folder, coalesce(sum(row_count), 0)::BIGINT AS row_count
    FROM lake_files WHERE listing = 'manifest' GROUP BY ALL
)
SELECT *, row_count // 100 AS daily_change_rows, row_count / 100 * 200 * 2 / 1048576 AS estimated_log_growth_mb
FROM tables
