-- Every non-null field of every readable erp line.
WITH objects AS (
    SELECT * FROM landed_lines
    WHERE starts_with(feed, 'erp_') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), fields AS (
    SELECT line_id, lower(name) AS name, line ->> ('/' || replace(replace(name, '~', '~0'), '/', '~1')) AS value
    FROM (SELECT line_id, line, unnest(json_keys(line)) AS name FROM objects)
)
SELECT line_id, name AS column_name, 'stg_' || lower(feed) AS model_name, value
FROM objects JOIN fields USING (line_id) WHERE value IS NOT NULL
