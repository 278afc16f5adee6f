-- Each unit's latest and greatest row, with its first load date.
SELECT *, min(load_date) OVER (PARTITION BY unit_id) AS first_load_date FROM rental_units
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY load_date DESC, property_id DESC NULLS LAST,
    property_type DESC NULLS LAST, floor_plan DESC NULLS LAST, beds DESC NULLS LAST, sqft DESC NULLS LAST) = 1
