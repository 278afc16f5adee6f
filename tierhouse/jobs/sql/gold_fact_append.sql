-- Every row whose load date is the earliest for its hash.
SELECT *,
    sha256(concat_ws('||', from_date, to_date, price, max_price, effective_price, max_effective_price)) AS elt_scd_hash
FROM availability_history
QUALIFY load_date = min(load_date) OVER (PARTITION BY elt_scd_hash)
