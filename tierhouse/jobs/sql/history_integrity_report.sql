-- The unit history under each of the three rules, with every version compared to those that start before it.
WITH units AS (
    SELECT *, concat_ws('||', property_id, property_type, floor_plan, beds, sqft) AS content FROM rental_units
), successors AS (
    SELECT unit_id, load_date, lead(load_date) OVER later AS next_date, lead(list(DISTINCT content)) OVER later AS offered
    FROM units GROUP BY unit_id, load_date WINDOW later AS (PARTITION BY unit_id ORDER BY load_date)
), silver AS (
    SELECT * FROM units JOIN successors USING (unit_id, load_date) WHERE offered IS DISTINCT FROM [content]
), sound AS (
    SELECT * FROM (SELECT DISTINCT * FROM units) QUALIFY count(*) OVER (PARTITION BY unit_id, load_date) = 1
), gold AS (
    SELECT * FROM sound QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY unit_id ORDER BY load_date)
), spans AS (
    SELECT 'silver, closed next day' AS rule, unit_id, load_date, if(next_date IS NULL, NULL, load_date + 1) AS closed_on
    FROM silver
    UNION ALL SELECT 'silver, closed at successor', unit_id, load_date, next_date FROM silver
    UNION ALL SELECT 'gold', unit_id, load_date, lead(load_date) OVER (PARTITION BY unit_id ORDER BY load_date) FROM gold
), compared AS (
    SELECT *, count(*) FILTER (closed_on IS NULL) OVER (PARTITION BY rule, unit_id) AS currents,
        max(coalesce(closed_on, DATE '9999-12-31')) OVER (PARTITION BY rule, unit_id ORDER BY load_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM spans
)
SELECT rule, count(unit_id) AS versions, 0 AS stray_versions, count(DISTINCT unit_id) AS members,
    count(DISTINCT unit_id) FILTER (currents = 0) AS members_without_current,
    count(DISTINCT unit_id) FILTER (currents > 1) AS members_with_several_current,
    count(*) FILTER (load_date > reached) AS gaps, count(*) FILTER (load_date < reached) AS overlapping_versions
FROM (VALUES ('silver, closed next day'), ('silver, closed at successor'), ('gold')) AS rules(rule)
LEFT JOIN compared USING (rule) GROUP BY rule
