-- Readable and unreadable lines, and the field names seen, per feed and load date.
WITH lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS readable
    FROM landed_lines WHERE starts_with(feed, 'erp_')
), named AS (
    SELECT *, list_transform(json_keys(if(readable, line, '{}')), lambda name: lower(name)) AS names FROM lines
)
SELECT feed, load_date, count(*) FILTER (readable) AS accepted, count(*) FILTER (NOT readable) AS quarantined,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(DISTINCT names)))), ','), '') AS column_names
FROM named GROUP BY ALL
