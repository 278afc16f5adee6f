-- Rows past each delivery's watermark, compared with their lease's next date.
WITH leases AS (
    SELECT *,
        sha256(concat_ws('||', unit_id, prior_lease_id, resident, status, rent, lease_start, lease_end,
                         home_phone, work_phone, notes)) AS elt_scd_hash,
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS elt_valid_from
    FROM bronze_leases
), taken AS (
    SELECT * FROM leases l
    WHERE (load_date IS NULL OR elt_valid_from IS NOT NULL)
        AND (SELECT max(e.elt_valid_from) IS NULL OR max(e.elt_valid_from) < l.elt_valid_from
             FROM leases e WHERE e.batch_no < l.batch_no)
), days AS (
    SELECT lease_id, elt_valid_from, list_distinct([min(elt_scd_hash), max(elt_scd_hash)]) AS hashes
    FROM taken GROUP BY ALL
), successors AS (
    SELECT lease_id, elt_valid_from,
        lead(elt_valid_from) OVER later AS next_date, lead(hashes) OVER later AS next_hashes
    FROM days WINDOW later AS (PARTITION BY lease_id ORDER BY elt_valid_from NULLS FIRST)
)
SELECT t.* EXCLUDE (batch_no),
    CASE WHEN next_date IS NULL THEN DATE '9999-12-31' ELSE t.elt_valid_from + 1 END AS elt_valid_to,
    (next_date IS NULL)::INT AS current_record_flag
FROM taken t
LEFT JOIN successors s ON s.lease_id = t.lease_id
    AND s.elt_valid_from IS NOT DISTINCT FROM t.elt_valid_from
WHERE next_hashes IS DISTINCT FROM [t.elt_scd_hash]
