-- Current unit rows for which some incoming row of the unit has another hash.
WITH units AS (
    SELECT *, sha256(concat_ws('||', property_id, property_type, floor_plan, beds, sqft)) AS elt_scd_hash
    FROM rental_units
), incoming AS (
    SELECT * FROM units WHERE load_date = (SELECT max(load_date) FROM units)
), stored AS (
    SELECT * FROM units WHERE load_date < (SELECT max(load_date) FROM units)
    QUALIFY load_date = max(load_date) OVER (PARTITION BY unit_id)
)
SELECT * FROM stored s
WHERE EXISTS (SELECT 1 FROM incoming i WHERE i.unit_id = s.unit_id AND i.elt_scd_hash <> s.elt_scd_hash)
