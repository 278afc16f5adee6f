-- Health and clean-up candidates per folder. Rounding half to even is done in whole numbers.
WITH files AS (
    SELECT *, bool_or(listing = 'manifest') OVER (PARTITION BY workspace_id, folder, path) AS used
    FROM lake_files WHERE folder[1] NOT IN ('_', '.')
), folders AS (
    SELECT workspace_id, folder,
        bool_or(listing = 'manifest' OR (listing = 'storage' AND starts_with(path, '_delta_log/'))) AS is_table,
        count(*) FILTER (listing = 'manifest') AS num_files,
        coalesce(sum(size_bytes) FILTER (listing = 'manifest'), 0) AS total,
        count(*) FILTER (listing = 'storage' AND NOT used AND modified_at < TIMESTAMP '2025-07-01' - INTERVAL 168 HOUR
            AND NOT contains('/' || path, '/_') AND NOT contains('/' || path, '/.')) AS files_eligible,
        1073741824::BIGINT AS gb, greatest(num_files, 1) * 1048576 AS mb
    FROM files GROUP BY workspace_id, folder
)
SELECT workspace_id, folder,
    ((2000 * total + gb - 1 + (1000 * total // gb) % 2) // (2 * gb)) / 1000 AS size_gb, num_files,
    ((200 * total + mb - 1 + (100 * total // mb) % 2) // (2 * mb)) / 100 AS avg_file_mb,
    CASE WHEN total < 25 * mb AND num_files > 10 THEN 'FRAGMENTED' WHEN total > 2048 * mb THEN 'OVERSIZED FILES'
         ELSE 'OK' END AS health_flag,
    'DRY RUN' AS vacuum_status, files_eligible, '' AS error
FROM folders WHERE is_table
UNION ALL
SELECT workspace_id, folder, NULL, NULL, NULL, 'NOT DELTA', 'SKIPPED', NULL, 'Not a Delta table'
FROM folders WHERE NOT is_table
