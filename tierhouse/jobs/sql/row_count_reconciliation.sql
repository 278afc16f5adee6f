-- The last reported size of each rebuilt table against its manifest.
WITH reported AS (
    SELECT workspace_id, target_object, insert_count AS expected_rows FROM load_log
    WHERE status = 'Success' AND target_object IS NOT NULL
        AND process_name IN ('stage_current', 'snapshot_dimension', 'copy_table')
    QUALIFY row_number() OVER (PARTITION BY workspace_id, target_object ORDER BY end_time DESC, run_id DESC) = 1
), stored AS (
    SELECT workspace_id, folder AS target_object, sum(row_count)::BIGINT AS actual_rows
    FROM lake_files WHERE listing = 'manifest' GROUP BY ALL
)
SELECT *, actual_rows - expected_rows AS difference,
    CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM reported LEFT JOIN stored USING (workspace_id, target_object)
