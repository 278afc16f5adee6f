-- Keys and whole rows of all five feeds as text; a key with a null part is null.
WITH everything AS (
    SELECT 'rental_properties' AS table_name, load_date, property_id::TEXT AS key, to_json(t) AS whole
    FROM rental_properties t
    UNION ALL SELECT 'rental_units', load_date, unit_id::TEXT, to_json(t) FROM rental_units t
    UNION ALL SELECT 'comp_portfolio', load_date, comp_id || '|' || subject_id, to_json(t) FROM comp_portfolio t
    UNION ALL SELECT 'availability_periods', load_date, building_availability_id || '|' || period_id, to_json(t)
    FROM availability_periods t
    UNION ALL SELECT 'availability_history', load_date,
        building_availability_id || '|' || period_id || '|' || from_date, to_json(t)
    FROM availability_history t
), keys AS (
    SELECT table_name, load_date, key, count(*) AS size, count(DISTINCT whole) AS variants FROM everything GROUP BY ALL
)
SELECT table_name, load_date, sum(size)::BIGINT AS row_count, sum(if(key IS NULL, size, 0))::BIGINT AS null_key_rows,
    sum(size - variants)::BIGINT AS repeated_rows, count(key) AS distinct_keys,
    count(key) FILTER (variants > 1) AS conflicting_keys
FROM keys GROUP BY ALL
