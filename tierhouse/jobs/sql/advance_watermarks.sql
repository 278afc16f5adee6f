-- Silver control rows with the load time of their table's latest successful run.
WITH marks AS (
    SELECT workspace_id, target_object, load_time FROM load_log
    WHERE process_name = 'bronze_to_silver' AND status = 'Success' AND load_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, target_object ORDER BY end_time DESC, run_id DESC) = 1
)
SELECT c.workspace_id, control_key, tgt_db, tgt_table,
    coalesce(load_time,
        CASE WHEN regexp_full_match(last_extract, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(last_extract, '%m/%d/%Y %H:%M') END) AS last_extract,
    load_time IS NOT NULL AS updated
FROM load_control c
LEFT JOIN marks m ON m.workspace_id = c.workspace_id AND m.target_object = c.tgt_db || '.' || c.tgt_table
WHERE sheet = 'silver'
