-- Days on the market of each exit, by week and bedrooms.
WITH latest AS (
    SELECT max(load_date) AS load_date FROM availability_periods
), starts AS (
    SELECT building_availability_id, period_id, min(from_date) AS first_priced
    FROM availability_history JOIN latest USING (load_date) GROUP BY ALL
), units AS (
    SELECT unit_id AS building_availability_id, max(beds) AS beds
    FROM rental_units JOIN latest USING (load_date) GROUP BY ALL
), exits AS (
    SELECT exit_market + (5 - dayofweek(exit_market))::INT AS end_of_week, beds,
        coalesce(days_on_market, exit_market - enter_market, exit_market - first_priced) AS days
    FROM (SELECT DISTINCT * FROM availability_periods JOIN latest USING (load_date))
    LEFT JOIN starts USING (building_availability_id, period_id) LEFT JOIN units USING (building_availability_id)
    WHERE exit_market IS NOT NULL
)
SELECT end_of_week, beds, count(*) AS exits, avg(days) AS avg_days, median(days)::DOUBLE AS median_days
FROM exits WHERE days >= 0 GROUP BY ALL
