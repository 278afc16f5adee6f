-- Distinct price rows rolled up by state, fiscal year, quarter and month.
WITH latest AS (
    SELECT max(load_date) AS load_date FROM availability_history
), units AS (
    SELECT unit_id AS building_availability_id, max(property_id) AS property_id
    FROM rental_units JOIN latest USING (load_date) GROUP BY ALL
), states AS (
    SELECT property_id, max(state) AS state FROM rental_properties JOIN latest USING (load_date) GROUP BY ALL
), prices AS (
    SELECT building_availability_id, coalesce(state, 'Unknown') AS state, 'FY' || year(from_date) AS fiscal_year_name,
        'Q' || quarter(from_date) AS quarter_name, strftime(from_date, '%Y%m')::INT AS year_month,
        coalesce(effective_price, max_effective_price) AS rent
    FROM (SELECT DISTINCT * FROM availability_history JOIN latest USING (load_date))
    LEFT JOIN units USING (building_availability_id) LEFT JOIN states USING (property_id)
    WHERE year(from_date) BETWEEN 2024 AND 2040 AND rent IS NOT NULL
)
SELECT CASE WHEN state IS NULL THEN 'total' WHEN fiscal_year_name IS NULL THEN 'state'
            WHEN quarter_name IS NULL THEN 'year' WHEN year_month IS NULL THEN 'quarter' ELSE 'month' END AS level,
    state, fiscal_year_name, quarter_name, year_month, count(*) AS price_rows,
    count(DISTINCT building_availability_id) AS units, avg(rent) AS avg_rent
FROM prices GROUP BY ROLLUP (state, fiscal_year_name, quarter_name, year_month) HAVING count(*) > 0
