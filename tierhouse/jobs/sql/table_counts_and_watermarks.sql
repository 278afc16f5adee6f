-- Size, latest date and rows at that date of each watched table.
WITH dated AS (
    SELECT 'availability_history' AS table_name, load_date AS day FROM availability_history
    UNION ALL SELECT 'availability_periods', load_date FROM availability_periods
    UNION ALL SELECT 'rental_units', load_date FROM rental_units
    UNION ALL SELECT 'rental_properties', load_date FROM rental_properties
    UNION ALL SELECT 'comp_portfolio', load_date FROM comp_portfolio
    UNION ALL SELECT 'bronze_leases',
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END FROM bronze_leases
), names AS (
    SELECT unnest(['availability_history', 'availability_periods', 'rental_units', 'rental_properties',
                   'comp_portfolio', 'bronze_leases']) AS table_name
), marked AS (
    SELECT *, 1 AS one, day = max(day) OVER (PARTITION BY table_name) AS is_latest FROM dated
)
SELECT table_name, true AS table_exists, count(one) AS row_count, max(day) AS watermark,
    count(*) FILTER (is_latest) AS rows_at_watermark
FROM names LEFT JOIN marked USING (table_name) GROUP BY table_name
UNION ALL SELECT 'absent_table', false, NULL, NULL, NULL
