-- The readable ledger lines of all regions, provided that there are at least two.
WITH ledgers AS (
    SELECT * FROM landed_lines WHERE regexp_extract(feed, '^erp_(.+?)__(.+)$', 2) = 'ledger'
    QUALIFY count(DISTINCT feed) OVER () > 1
), objects AS (
    SELECT * FROM ledgers WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), fields AS (
    SELECT line_id, lower(name) AS name, line ->> ('/' || replace(replace(name, '~', '~0'), '/', '~1')) AS value
    FROM (SELECT line_id, line, unnest(json_keys(line)) AS name FROM objects)
)
SELECT line_id, regexp_replace(feed, '__ledger$', '') AS source_system, load_date,
    max(value) FILTER (name = 'id') AS id,
    max(value) FILTER (name = 'account') AS account,
    max(value) FILTER (name = 'amount') AS amount,
    max(value) FILTER (name = 'payee') AS payee,
    max(value) FILTER (name = 'memo') AS memo,
    max(value) FILTER (name = 'currency') AS currency,
    max(value) FILTER (name = 'costcenter') AS costcenter
FROM objects LEFT JOIN fields USING (line_id) GROUP BY ALL
