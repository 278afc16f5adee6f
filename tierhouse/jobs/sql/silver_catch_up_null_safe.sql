-- All dated lease rows, hashed with a null token and closed at their successor's date.
WITH leases AS (
    SELECT * EXCLUDE (batch_no),
        sha256(array_to_string(list_transform(
            [unit_id::TEXT, prior_lease_id::TEXT, resident, status, rent::TEXT, lease_start::TEXT, lease_end::TEXT,
             home_phone, work_phone, notes], lambda value: coalesce(value, '<null>')), '||')) AS elt_scd_hash,
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS elt_valid_from
    FROM bronze_leases
), taken AS (
    SELECT * FROM leases WHERE elt_valid_from IS NOT NULL
), days AS (
    SELECT lease_id, elt_valid_from, list_distinct([min(elt_scd_hash), max(elt_scd_hash)]) AS hashes
    FROM taken GROUP BY ALL
), successors AS (
    SELECT lease_id, elt_valid_from,
        lead(elt_valid_from) OVER later AS next_date, lead(hashes) OVER later AS next_hashes
    FROM days WINDOW later AS (PARTITION BY lease_id ORDER BY elt_valid_from NULLS FIRST)
)
SELECT t.*,
    CASE WHEN next_date IS NULL THEN DATE '9999-12-31' ELSE next_date END AS elt_valid_to,
    (next_date IS NULL)::INT AS current_record_flag
FROM taken t
LEFT JOIN successors s ON s.lease_id = t.lease_id
    AND s.elt_valid_from IS NOT DISTINCT FROM t.elt_valid_from
WHERE next_hashes IS DISTINCT FROM [t.elt_scd_hash]
