-- Each unit and lease's rows of its latest date, and all rows with a null in that key.
WITH leases AS (
    SELECT * EXCLUDE (batch_no),
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS elt_valid_from
    FROM bronze_leases
)
SELECT *,
    abs(('0x' || left(sha256(concat(unit_id, '|', lease_id, '|', elt_valid_from)), 16))::UBIGINT::BIT::BIGINT)
        AS surrogate_key
FROM leases WHERE elt_valid_from IS NOT NULL
QUALIFY unit_id IS NULL OR lease_id IS NULL OR elt_valid_from = max(elt_valid_from) OVER (PARTITION BY unit_id, lease_id)
