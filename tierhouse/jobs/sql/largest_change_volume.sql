-- The twenty largest change-log estimates.
WITH tables AS (
    SELECT workspace_id, folder, coalesce(sum(row_count), 0)::BIGINT AS row_count
    FROM lake_files WHERE listing = 'manifest' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY row_count DESC, workspace_id, folder) AS place, *,
    row_count / 100 * 200 * 2 / 1048576 AS estimated_log_growth_mb
FROM tables QUALIFY place <= 20
