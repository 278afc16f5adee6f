-- Price rows compared with all rows of their unit's next load date.
WITH taken AS (
    SELECT *,
        sha256(concat_ws('||', period_id, from_date, to_date, price, max_price, effective_price,
                         max_effective_price)) AS elt_scd_hash,
        load_date AS elt_valid_from
    FROM availability_history
), days AS (
    SELECT building_availability_id, elt_valid_from, list_distinct([min(elt_scd_hash), max(elt_scd_hash)]) AS hashes
    FROM taken GROUP BY ALL
), successors AS (
    SELECT building_availability_id, elt_valid_from,
        lead(elt_valid_from) OVER later AS next_date, lead(hashes) OVER later AS next_hashes
    FROM days WINDOW later AS (PARTITION BY building_availability_id ORDER BY elt_valid_from NULLS FIRST)
)
SELECT t.*,
    CASE WHEN next_date IS NULL THEN DATE '9999-12-31' ELSE t.elt_valid_from + 1 END AS elt_valid_to,
    (next_date IS NULL)::INT AS current_record_flag
FROM taken t
LEFT JOIN successors s ON s.building_availability_id = t.building_availability_id
    AND s.elt_valid_from IS NOT DISTINCT FROM t.elt_valid_from
WHERE next_hashes IS DISTINCT FROM [t.elt_scd_hash]
