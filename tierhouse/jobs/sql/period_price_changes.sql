-- Each period's date bounds, and its rents compared row by row.
WITH latest AS (
    SELECT max(load_date) AS load_date FROM availability_history
), spans AS (
    SELECT DISTINCT *, coalesce(price, max_price) AS rent
    FROM availability_history JOIN latest USING (load_date) WHERE period_id IS NOT NULL
), steps AS (
    SELECT *, from_date IS NOT NULL AND rent IS NOT NULL AS on_path,
        lag(rent) OVER (PARTITION BY building_availability_id, period_id, on_path ORDER BY from_date, rent) AS before
    FROM spans
)
SELECT building_availability_id, period_id, min(from_date) AS first_date, max(to_date) AS last_date,
    count(*) FILTER (on_path) AS path_rows,
    first(rent ORDER BY from_date, rent) FILTER (on_path) AS first_price,
    last(rent ORDER BY from_date, rent) FILTER (on_path) AS last_price,
    count(*) FILTER (on_path AND rent < before) AS cuts, count(*) FILTER (on_path AND rent > before) AS raises
FROM steps GROUP BY ALL
