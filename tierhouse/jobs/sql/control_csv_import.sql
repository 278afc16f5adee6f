-- Each sheet line, with its typed fields if all nine are sound.
WITH records AS (
    SELECT line_id, regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){9}') AS well_formed,
        list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')) AS cells,
        cells[9] AS last_extract
    FROM landed_lines
    WHERE feed = 'control_csv' AND line <> '' AND regexp_replace(line, '^\x{FEFF}', '')
        <> 'workspace_id,control_key,active_ind,src_server,src_table,src_columns,tgt_table,key_field,last_extract'
), typed AS (
    SELECT line_id, cells,
        if(regexp_full_match(cells[1], '[0-9]+'), try_cast(cells[1] AS BIGINT), NULL) AS workspace_id,
        if(regexp_full_match(cells[2], '[0-9]+'), try_cast(cells[2] AS INT), NULL) AS control_key,
        if(regexp_full_match(cells[3], '[0-9]+'), try_cast(cells[3] AS INT), NULL) AS active_ind,
        cells[4] AS src_server, cells[5] AS src_table, cells[6] AS src_columns, cells[7] AS tgt_table,
        cells[8] AS key_field,
        CASE WHEN regexp_full_match(last_extract, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(last_extract, '%m/%d/%Y %H:%M') END AS last_extract
    FROM records WHERE well_formed
), sound AS (
    SELECT * EXCLUDE (cells) FROM typed
    WHERE (cells[1] IS NULL) = (workspace_id IS NULL) AND (cells[2] IS NULL) = (control_key IS NULL)
        AND (cells[3] IS NULL) = (active_ind IS NULL) AND (cells[9] IS NULL) = (last_extract IS NULL)
)
SELECT records.line_id, sound.line_id IS NOT NULL AS accepted, sound.* EXCLUDE (line_id)
FROM records LEFT JOIN sound ON sound.line_id = records.line_id
