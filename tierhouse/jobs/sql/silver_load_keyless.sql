-- Every row past its delivery's watermark, all current, with the id inside the hash.
WITH leases AS (
    SELECT *,
        sha256(concat_ws('||', lease_id, unit_id, prior_lease_id, resident, status, rent, lease_start, lease_end,
                         home_phone, work_phone, notes)) AS elt_scd_hash,
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS elt_valid_from
    FROM bronze_leases
), taken AS (
    SELECT * FROM leases l
    WHERE (load_date IS NULL OR elt_valid_from IS NOT NULL)
        AND (SELECT max(e.elt_valid_from) IS NULL OR max(e.elt_valid_from) < l.elt_valid_from
             FROM leases e WHERE e.batch_no < l.batch_no)
)
SELECT * EXCLUDE (batch_no), DATE '9999-12-31' AS elt_valid_to, 1 AS current_record_flag FROM taken
