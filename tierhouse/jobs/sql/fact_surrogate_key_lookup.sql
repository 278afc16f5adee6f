-- Each price row joined to the unit version that covers its start; a first version reaches back for ever.
WITH sound AS (
    SELECT *, concat_ws('||', property_id, property_type, floor_plan, beds, sqft) AS content
    FROM (SELECT DISTINCT * FROM rental_units) QUALIFY count(*) OVER (PARTITION BY unit_id, load_date) = 1
), starts AS (
    SELECT unit_id, load_date AS version_from, sqft FROM sound
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY unit_id ORDER BY load_date)
), versions AS (
    SELECT *, if(row_number() OVER later = 1, DATE '-infinity', version_from) AS since,
        lead(version_from, 1, DATE 'infinity') OVER later AS until
    FROM starts WINDOW later AS (PARTITION BY unit_id ORDER BY version_from)
)
SELECT building_availability_id, period_id, load_date, from_date, price,
    CASE WHEN version_from <= from_date THEN 'in_force' WHEN version_from > from_date THEN 'earliest'
         ELSE 'none' END AS match_kind,
    version_from, sqft,
    abs(('0x' || left(sha256(unit_id || '|' || version_from), 16))::UBIGINT::BIT::BIGINT) AS surrogate_key
FROM availability_history
LEFT JOIN versions ON unit_id = building_availability_id AND since <= from_date AND from_date < until
