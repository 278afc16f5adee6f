-- Every pair of a distinct period row and a distinct price row, with the unit's size.
WITH sizes AS (
    SELECT unit_id AS building_availability_id, load_date, max(sqft) AS sqft FROM rental_units GROUP BY ALL
), pairs AS (
    SELECT building_availability_id, period_id, load_date, from_date, to_date, exit_market, deposit,
        coalesce(price, max_price) AS price, sqft
    FROM (SELECT DISTINCT * FROM availability_periods)
    JOIN (SELECT DISTINCT * FROM availability_history) USING (building_availability_id, period_id, load_date)
    LEFT JOIN sizes USING (building_availability_id, load_date)
)
SELECT *,
    (sign(price) * sign(sqft) * (((abs(price) * 200)::BIGINT + abs(sqft)) // (2 * nullif(abs(sqft::BIGINT), 0)))
        * 0.01)::DECIMAL(10, 2) AS price_per_sqft,
    if(exit_market IS NULL OR exit_market > to_date, 1, 0) AS vacant
FROM pairs
