-- The star join carried out in full for every snapshot, then counted per period row.
WITH periods AS (
    SELECT *, row_number() OVER () AS row_no FROM availability_periods
), joined AS (
    SELECT row_no, load_date, count(*) AS size, count(h.period_id) AS prices, count(u.found) AS units,
        count(p.property_id) AS properties
    FROM periods
    LEFT JOIN availability_history h USING (building_availability_id, period_id, load_date)
    LEFT JOIN (SELECT unit_id AS building_availability_id, property_id, load_date, true AS found FROM rental_units) u
        USING (building_availability_id, load_date)
    LEFT JOIN (SELECT DISTINCT comp_id AS property_id, subject_id, load_date FROM comp_portfolio)
        USING (property_id, load_date)
    LEFT JOIN rental_properties p USING (property_id, load_date)
    GROUP BY ALL
)
SELECT load_date, count(*) AS period_rows, count(*) FILTER (prices = 0) AS without_history,
    count(*) FILTER (units = 0) AS without_unit, count(*) FILTER (units > 0 AND properties = 0) AS without_property,
    sum(size)::BIGINT AS fact_rows
FROM joined GROUP BY load_date
