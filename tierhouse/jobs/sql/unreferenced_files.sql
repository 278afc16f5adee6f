-- Old, visible files of tables that no manifest names.
SELECT workspace_id, folder, path, size_bytes, modified_at FROM lake_files
WHERE folder[1] NOT IN ('_', '.')
QUALIFY listing = 'storage' AND modified_at < TIMESTAMP '2025-07-01' - INTERVAL 168 HOUR
    AND NOT contains('/' || path, '/_') AND NOT contains('/' || path, '/.')
    AND NOT bool_or(listing = 'manifest') OVER (PARTITION BY workspace_id, folder, path)
    AND bool_or(listing = 'manifest' OR (listing = 'storage' AND starts_with(path, '_delta_log/')))
        OVER (PARTITION BY workspace_id, folder)
