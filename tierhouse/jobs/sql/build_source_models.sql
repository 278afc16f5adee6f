-- The columns of each staged model, and of each name that several regions stage, with their counts.
WITH named AS (
    SELECT line_id, line, split_part(feed, '__', 1) AS source, CASE
        WHEN starts_with(feed, 'erp_east__') OR feed = 'erp_north__ledger' THEN split_part(lower(feed), '__', 2)
        WHEN starts_with(feed, 'erp_west__') THEN replace(lower(feed), 'erp_west__', '')
        WHEN feed = 'erp_north__levy' THEN 'erp_north__levy_ref' END AS entity
    FROM landed_lines
), shared AS (
    SELECT entity FROM named GROUP BY entity HAVING count(DISTINCT source) > 1
), objects AS (
    SELECT * FROM named
    WHERE entity IS NOT NULL AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), members AS (
    SELECT 'stg_' || source || '__' || entity AS model_name, line, NULL AS origin FROM objects
    UNION ALL
    SELECT 'int_erp__' || entity || '_all', line, source FROM objects SEMI JOIN shared USING (entity)
), cells AS (
    SELECT model_name, lower(name) AS column_name, line ->> ('/' || replace(replace(name, '~', '~0'), '/', '~1')) AS value
    FROM (SELECT model_name, line, unnest(json_keys(line)) AS name FROM members)
    UNION ALL
    SELECT model_name, 'origin', origin FROM members WHERE origin IS NOT NULL
)
SELECT model_name, column_name, row_count, count(value) AS filled_rows, count(DISTINCT value) AS distinct_values
FROM cells JOIN (SELECT model_name, count(*) AS row_count FROM members GROUP BY ALL) USING (model_name)
GROUP BY ALL
