-- Undisputed lease rows as cells, each compared with the same cell on the date before.
WITH leases AS (
    SELECT DISTINCT * EXCLUDE (batch_no),
        CASE WHEN regexp_full_match(load_date, '[0-9]{8}') AND load_date >= '0001'
             THEN try_strptime(load_date, '%Y%m%d')::DATE END AS changed_on
    FROM bronze_leases
), sound AS (
    SELECT * FROM leases WHERE lease_id IS NOT NULL AND changed_on IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY lease_id, changed_on) = 1
), cells AS (
    SELECT lease_id, changed_on,
        unnest(['unit_id', 'prior_lease_id', 'resident', 'status', 'rent', 'lease_start', 'lease_end',
                'home_phone', 'work_phone', 'notes']) AS column_name,
        unnest([unit_id::TEXT, prior_lease_id::TEXT, resident, status, rent::TEXT, lease_start::TEXT, lease_end::TEXT,
                home_phone, work_phone, notes]) AS new_value
    FROM sound
)
SELECT lease_id, changed_on, column_name, lag(changed_on) OVER earlier AS previous_date,
    lag(new_value) OVER earlier AS old_value, new_value
FROM cells WINDOW earlier AS (PARTITION BY lease_id, column_name ORDER BY changed_on)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
