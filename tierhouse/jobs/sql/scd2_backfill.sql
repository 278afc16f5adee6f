-- A version for each undisputed period row whose hash differs from the one before.
WITH sound AS (
    SELECT * EXCLUDE (load_date),
        sha256(concat_ws('||', deposit, enter_market, exit_market, days_on_market)) AS elt_scd_hash,
        load_date AS elt_valid_from
    FROM (SELECT DISTINCT * FROM availability_periods)
    QUALIFY count(*) OVER (PARTITION BY building_availability_id, period_id, load_date) = 1
), starts AS (
    SELECT * FROM sound
    QUALIFY elt_scd_hash IS DISTINCT FROM
        lag(elt_scd_hash) OVER (PARTITION BY building_availability_id, period_id ORDER BY elt_valid_from)
)
SELECT *,
    coalesce(lead(elt_valid_from) OVER later, DATE '9999-12-31') AS elt_valid_to,
    (lead(elt_valid_from) OVER later IS NULL)::INT AS current_record_flag
FROM starts WINDOW later AS (PARTITION BY building_availability_id, period_id ORDER BY elt_valid_from)
