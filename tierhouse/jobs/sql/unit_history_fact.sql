-- The latest periods left joined to prices, units, comparison links and properties.
-- Prices per square foot are rounded in whole cents, since dividing decimals gives a double here.
WITH wide AS (
    SELECT a.building_availability_id AS unit_id, u.property_id, p.building_name, p.lat AS latitude, p.lon AS longitude,
        p.street_address, p.city, p.state, p.zip,
        CASE WHEN u.property_type = 'Comp' THEN c.subject_id ELSE u.property_id END AS subject_id, a.deposit,
        coalesce(a.enter_market, min(h.from_date) OVER same_period) AS enter_market, a.exit_market, a.days_on_market,
        coalesce(a.exit_market, max(h.to_date) OVER same_period) AS last_day,
        coalesce(h.effective_price, h.max_effective_price) AS paid, coalesce(h.price, h.max_price) AS price, u.sqft,
        a.load_date AS today, h.from_date, h.to_date, h.period_id, u.property_type, h.load_date
    FROM availability_periods a
    LEFT JOIN availability_history h
        ON h.building_availability_id = a.building_availability_id AND h.period_id = a.period_id
        AND h.load_date = a.load_date
    LEFT JOIN rental_units u ON u.unit_id = a.building_availability_id AND u.load_date = a.load_date
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (portfolio) FROM comp_portfolio) c
        ON c.comp_id = u.property_id AND c.load_date = a.load_date
    LEFT JOIN rental_properties p ON p.property_id = u.property_id AND p.load_date = a.load_date
    WHERE a.load_date = (SELECT max(load_date) FROM availability_periods)
    WINDOW same_period AS (PARTITION BY a.building_availability_id, a.period_id)
)
SELECT unit_id, property_id, building_name, latitude, longitude, street_address, city, state, zip, subject_id, deposit,
    enter_market, exit_market, coalesce(days_on_market, last_day - enter_market) AS days_on_market,
    paid AS effective_price,
    (sign(paid) * sign(sqft) * (((abs(paid) * 200)::BIGINT + abs(sqft)) // (2 * nullif(abs(sqft::BIGINT), 0)))
        * 0.01)::DECIMAL(10, 2) AS effective_price_per_sqft,
    price,
    (sign(price) * sign(sqft) * (((abs(price) * 200)::BIGINT + abs(sqft)) // (2 * nullif(abs(sqft::BIGINT), 0)))
        * 0.01)::DECIMAL(10, 2) AS price_per_sqft,
    sqft, if(today - exit_market <= 30, 1, 0) AS leased_up,
    if(exit_market IS NULL OR exit_market > to_date, 1, 0) AS vacant,
    from_date, to_date, period_id, property_type, load_date
FROM wide
