-- Leases that have different rows under one hash.
SELECT lease_id,
    sha256(concat_ws('||', unit_id, prior_lease_id, resident, status, rent, lease_start, lease_end,
                     home_phone, work_phone, notes)) AS elt_scd_hash,
    count(DISTINCT (unit_id, prior_lease_id, resident, status, rent, lease_start, lease_end,
                    home_phone, work_phone, notes)) AS variants,
    count(*) AS row_count
FROM bronze_leases WHERE lease_id IS NOT NULL GROUP BY ALL HAVING variants > 1
