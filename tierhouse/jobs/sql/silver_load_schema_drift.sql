-- Ledger lines hashed over whichever fields they have, compared with their entry's next date.
WITH objects AS (
    SELECT * FROM landed_lines
    WHERE feed IN ('erp_east__ledger', 'erp_west__ledger', 'erp_north__ledger')
        AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), fields AS (
    SELECT line_id, lower(name) AS name, line ->> ('/' || replace(replace(name, '~', '~0'), '/', '~1')) AS value
    FROM (SELECT line_id, line, unnest(json_keys(line)) AS name FROM objects)
), taken AS (
    SELECT line_id, feed,
        max(value) FILTER (name = 'id') AS id,
        max(value) FILTER (name = 'account') AS account,
        max(value) FILTER (name = 'amount') AS amount,
        max(value) FILTER (name = 'costcenter') AS costcenter,
        max(value) FILTER (name = 'currency') AS currency,
        max(value) FILTER (name = 'memo') AS memo,
        max(value) FILTER (name = 'payee') AS payee,
        sha256(coalesce(string_agg(value, '||' ORDER BY name) FILTER (name <> 'id'), '')) AS elt_scd_hash,
        load_date AS elt_valid_from
    FROM objects LEFT JOIN fields USING (line_id) GROUP BY ALL
), days AS (
    SELECT feed, id, elt_valid_from, list_distinct([min(elt_scd_hash), max(elt_scd_hash)]) AS hashes
    FROM taken GROUP BY ALL
), successors AS (
    SELECT feed, id, elt_valid_from,
        lead(elt_valid_from) OVER later AS next_date, lead(hashes) OVER later AS next_hashes
    FROM days WINDOW later AS (PARTITION BY feed, id ORDER BY elt_valid_from NULLS FIRST)
)
SELECT t.*,
    CASE WHEN next_date IS NULL THEN DATE '9999-12-31' ELSE t.elt_valid_from + 1 END AS elt_valid_to,
    (next_date IS NULL)::INT AS current_record_flag
FROM taken t
LEFT JOIN successors s ON s.feed = t.feed AND s.id = t.id
    AND s.elt_valid_from IS NOT DISTINCT FROM t.elt_valid_from
WHERE next_hashes IS DISTINCT FROM [t.elt_scd_hash]
