-- The history that a rebuild from the winning row of every lease and date gives.
WITH leases AS (
    SELECT *,
        sha256(concat_ws('||', unit_id, prior_lease_id, resident, status, rent, lease_start, lease_end,
                         home_phone, work_phone, notes)) AS elt_scd_hash,
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS elt_valid_from
    FROM bronze_leases
), winners AS (
    SELECT lease_id, elt_scd_hash, elt_valid_from FROM leases
    WHERE lease_id IS NOT NULL AND elt_valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lease_id, elt_valid_from ORDER BY batch_no DESC, elt_scd_hash DESC) = 1
), starts AS (
    SELECT * FROM winners
    QUALIFY elt_scd_hash IS DISTINCT FROM lag(elt_scd_hash) OVER (PARTITION BY lease_id ORDER BY elt_valid_from)
)
SELECT *,
    coalesce(lead(elt_valid_from) OVER later, DATE '9999-12-31') AS elt_valid_to,
    (lead(elt_valid_from) OVER later IS NULL)::INT AS current_record_flag
FROM starts WINDOW later AS (PARTITION BY lease_id ORDER BY elt_valid_from)
