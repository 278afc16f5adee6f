-- Every period spread into its days, then distinct units counted per city and day.
WITH latest AS (
    SELECT max(load_date) AS load_date FROM availability_periods
), units AS (
    SELECT unit_id, max(property_id) AS property_id FROM rental_units JOIN latest USING (load_date) GROUP BY ALL
), cities AS (
    SELECT property_id, max(city) AS city FROM rental_properties JOIN latest USING (load_date) GROUP BY ALL
), days AS (
    SELECT building_availability_id AS unit_id,
        unnest(generate_series(greatest(enter_market, DATE '2024-01-01'),
                               least(exit_market - 1, load_date, DATE '2040-12-31'), INTERVAL 1 DAY))::DATE AS day
    FROM availability_periods JOIN latest USING (load_date) WHERE enter_market IS NOT NULL
)
SELECT coalesce(city, 'Unknown') AS city, day, count(DISTINCT unit_id) AS units_on_market
FROM days LEFT JOIN units USING (unit_id) LEFT JOIN cities USING (property_id) GROUP BY ALL
