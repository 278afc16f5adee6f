-- The versions that the latest date starts, where a unit counts only on the dates on which its rows agree.
WITH sound AS (
    SELECT *, sha256(concat_ws('||', property_id, property_type, floor_plan, beds, sqft)) AS elt_scd_hash
    FROM (SELECT DISTINCT * FROM rental_units)
    QUALIFY count(*) OVER (PARTITION BY unit_id, load_date) = 1
)
SELECT * FROM sound
QUALIFY elt_scd_hash IS DISTINCT FROM lag(elt_scd_hash) OVER (PARTITION BY unit_id ORDER BY load_date)
    AND load_date = (SELECT max(load_date) FROM rental_units)
