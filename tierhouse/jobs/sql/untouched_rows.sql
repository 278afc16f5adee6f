-- Current unit rows whose unit is not in the latest snapshot.
WITH units AS (
    SELECT *, sha256(concat_ws('||', property_id, property_type, floor_plan, beds, sqft)) AS elt_scd_hash
    FROM rental_units
), incoming AS (
    SELECT * FROM units WHERE load_date = (SELECT max(load_date) FROM units)
), stored AS (
    SELECT * FROM units WHERE load_date < (SELECT max(load_date) FROM units)
    QUALIFY load_date = max(load_date) OVER (PARTITION BY unit_id)
)
SELECT * FROM stored ANTI JOIN incoming USING (unit_id)
