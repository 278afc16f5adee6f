-- A version for each undisputed unit row whose hash differs from the one before.
WITH sound AS (
    SELECT * EXCLUDE (load_date),
        sha256(concat_ws('||', property_id, property_type, floor_plan, beds, sqft)) AS elt_scd_hash,
        load_date AS elt_valid_from
    FROM (SELECT DISTINCT * FROM rental_units)
    QUALIFY count(*) OVER (PARTITION BY unit_id, load_date) = 1
), starts AS (
    SELECT * FROM sound
    QUALIFY elt_scd_hash IS DISTINCT FROM lag(elt_scd_hash) OVER (PARTITION BY unit_id ORDER BY elt_valid_from)
)
SELECT *,
    coalesce(lead(elt_valid_from) OVER later, DATE '9999-12-31') AS elt_valid_to,
    (lead(elt_valid_from) OVER later IS NULL)::INT AS current_record_flag,
    abs(('0x' || left(sha256(unit_id || '|' || elt_valid_from), 16))::UBIGINT::BIT::BIGINT) AS surrogate_key
FROM starts WINDOW later AS (PARTITION BY unit_id ORDER BY elt_valid_from)
