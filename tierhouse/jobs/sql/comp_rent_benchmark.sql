-- Mean rent per square foot of each subject's own units and of its comparison properties' units.
WITH latest AS (
    SELECT max(load_date) AS load_date FROM availability_history
), rents AS (
    SELECT building_availability_id AS unit_id, coalesce(price, max_price) AS rent
    FROM availability_history JOIN latest USING (load_date) WHERE from_date IS NOT NULL AND rent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY from_date DESC, rent DESC) = 1
), rates AS (
    SELECT max(property_id) AS property_id, max(rent)::DOUBLE / max(sqft) AS rate
    FROM rental_units JOIN latest USING (load_date) JOIN rents USING (unit_id) GROUP BY unit_id HAVING max(sqft) > 0
), links AS (
    SELECT DISTINCT subject_id, comp_id FROM comp_portfolio JOIN latest USING (load_date) WHERE subject_id IS NOT NULL
), own AS (
    SELECT subject_id, count(rate) AS own_units, avg(rate) AS own_rate
    FROM (SELECT DISTINCT subject_id FROM links) LEFT JOIN rates ON property_id = subject_id GROUP BY ALL
), comps AS (
    SELECT subject_id, count(rate) AS comp_units, avg(rate) AS comp_rate
    FROM links LEFT JOIN rates ON property_id = nullif(comp_id, subject_id) GROUP BY ALL
)
SELECT *, own_rate / nullif(comp_rate, 0) AS rent_index FROM own JOIN comps USING (subject_id)
