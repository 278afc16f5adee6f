-- Prices per property and load date, as the view shows them after the first load and after the second.
WITH loads(load_no, until) AS (VALUES (1, DATE '2025-06-09'), (2, DATE 'infinity')),
units AS (
    SELECT load_no, unit_id, property_id FROM loads JOIN rental_units ON load_date <= until
    QUALIFY load_date = max(load_date) OVER (PARTITION BY load_no)
), homes AS (
    SELECT load_no, unit_id AS building_availability_id, max(property_id) AS property_id FROM units GROUP BY ALL
)
SELECT load_no, property_id, load_date, count(*) AS price_rows, count(DISTINCT building_availability_id) AS units,
    avg(price) AS avg_price
FROM loads JOIN availability_history ON load_date <= until LEFT JOIN homes USING (load_no, building_availability_id)
GROUP BY ALL
