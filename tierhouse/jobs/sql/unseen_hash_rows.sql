-- Price rows whose period and hash first occur together in the latest snapshot.
SELECT *,
    sha256(concat_ws('||', from_date, to_date, price, max_price, effective_price, max_effective_price)) AS elt_scd_hash
FROM availability_history
QUALIFY min(load_date) OVER (PARTITION BY building_availability_id, period_id, elt_scd_hash) = max(load_date) OVER ()
