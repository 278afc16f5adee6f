-- Open and recently leased units per property and snapshot.
WITH units AS (
    SELECT unit_id AS building_availability_id, load_date, max(property_id) AS property_id FROM rental_units GROUP BY ALL
), counts AS (
    SELECT property_id, load_date, count(DISTINCT building_availability_id) AS units,
        count(DISTINCT building_availability_id) FILTER (period_id IS NOT NULL AND exit_market IS NULL) AS open_units,
        count(DISTINCT building_availability_id) FILTER (load_date - exit_market <= 30) AS leased_up_units
    FROM units LEFT JOIN availability_periods USING (building_availability_id, load_date)
    WHERE property_id IS NOT NULL GROUP BY ALL
)
SELECT *, open_units / units AS vacancy_rate,
    open_units - lag(open_units) OVER (PARTITION BY property_id ORDER BY load_date) AS open_change
FROM counts
