-- Each period's latest undisputed row, with the date of its first.
WITH sound AS (
    SELECT * FROM (SELECT DISTINCT * FROM availability_periods)
    QUALIFY count(*) OVER (PARTITION BY building_availability_id, period_id, load_date) = 1
)
SELECT *, min(load_date) OVER same_period AS first_load_date FROM sound
WINDOW same_period AS (PARTITION BY building_availability_id, period_id)
QUALIFY load_date = max(load_date) OVER same_period
