-- Runs of consecutive snapshots in which a unit has the same values.
WITH snapshots AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS number FROM (SELECT DISTINCT load_date FROM rental_units)
), seen AS (
    SELECT * FROM rental_units JOIN snapshots USING (load_date)
    QUALIFY row_number() OVER (PARTITION BY unit_id, load_date ORDER BY property_id NULLS FIRST,
        property_type NULLS FIRST, floor_plan NULLS FIRST, beds NULLS FIRST, sqft NULLS FIRST) = 1
), islands AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY unit_id, property_id, property_type, floor_plan, beds, sqft ORDER BY number) AS island
    FROM seen
), versions AS (
    SELECT * EXCLUDE (load_date, number), min(load_date) AS elt_valid_from, max(number) AS last_number
    FROM islands GROUP BY ALL
)
SELECT v.* EXCLUDE (island, last_number),
    coalesce(s.load_date, DATE '9999-12-31') AS elt_valid_to,
    (s.load_date IS NULL)::INT AS current_record_flag,
    CASE WHEN again.unit_id IS NOT NULL THEN 'changed' WHEN s.load_date IS NOT NULL THEN 'deleted' END AS end_reason
FROM versions v
LEFT JOIN snapshots s ON s.number = v.last_number + 1
LEFT JOIN seen again ON again.unit_id = v.unit_id AND again.number = s.number
