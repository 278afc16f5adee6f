-- A version for each undisputed property row whose content differs from the one before.
WITH sound AS (
    SELECT * EXCLUDE (load_date), load_date AS elt_valid_from,
        concat_ws('||', building_name, lat, lon, street_address, city, state, zip) AS content
    FROM (SELECT DISTINCT * FROM rental_properties)
    QUALIFY count(*) OVER (PARTITION BY property_id, load_date) = 1
), starts AS (
    SELECT * EXCLUDE (content) FROM sound
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY property_id ORDER BY elt_valid_from)
)
SELECT *,
    coalesce(lead(elt_valid_from) OVER later, DATE '9999-12-31') AS elt_valid_to,
    (lead(elt_valid_from) OVER later IS NULL)::INT AS current_record_flag,
    abs(('0x' || left(sha256(property_id || '|' || elt_valid_from), 16))::UBIGINT::BIT::BIGINT) AS surrogate_key
FROM starts WINDOW later AS (PARTITION BY property_id ORDER BY elt_valid_from)
