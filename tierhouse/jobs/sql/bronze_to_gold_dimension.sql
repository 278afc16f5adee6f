-- Gold sees each lease's latest taken date per delivery, unless its rows of that date disagree.
WITH leases AS (
    SELECT *,
        sha256(concat_ws('||', unit_id, prior_lease_id, resident, status, rent, lease_start, lease_end,
                         home_phone, work_phone, notes)) AS elt_scd_hash,
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS elt_valid_from
    FROM bronze_leases
), usable AS (
    SELECT DISTINCT * FROM leases WHERE lease_id IS NOT NULL AND elt_valid_from IS NOT NULL
), staged AS (
    SELECT * EXCLUDE (batch_no) FROM usable u
    WHERE elt_valid_from > ALL (SELECT max(e.elt_valid_from) FROM usable e WHERE e.batch_no < u.batch_no GROUP BY batch_no)
    QUALIFY elt_valid_from = max(elt_valid_from) OVER (PARTITION BY lease_id, batch_no)
        AND count(*) OVER (PARTITION BY lease_id, elt_valid_from) = 1
), starts AS (
    SELECT * FROM staged
    QUALIFY elt_scd_hash IS DISTINCT FROM lag(elt_scd_hash) OVER (PARTITION BY lease_id ORDER BY elt_valid_from)
)
SELECT *,
    coalesce(lead(elt_valid_from) OVER later, DATE '9999-12-31') AS elt_valid_to,
    (lead(elt_valid_from) OVER later IS NULL)::INT AS current_record_flag,
    abs(('0x' || left(sha256(lease_id || '|' || elt_valid_from), 16))::UBIGINT::BIT::BIGINT) AS surrogate_key
FROM starts WINDOW later AS (PARTITION BY lease_id ORDER BY elt_valid_from)
