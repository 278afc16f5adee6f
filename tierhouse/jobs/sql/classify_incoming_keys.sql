-- Each period's rows of the latest date against those of its own latest earlier date.
WITH sides AS (
    SELECT *, load_date = (SELECT max(load_date) FROM availability_periods) AS incoming FROM availability_periods
    QUALIFY load_date = max(load_date) OVER (PARTITION BY building_availability_id, period_id, incoming)
)
SELECT building_availability_id, period_id,
    CASE WHEN bool_and(incoming) THEN 'new' WHEN NOT bool_or(incoming) THEN 'untouched'
         WHEN count(DISTINCT (deposit, enter_market, exit_market, days_on_market)) > 1 THEN 'changed'
         ELSE 'unchanged' END AS change_kind,
    count(*) FILTER (NOT incoming) AS current_rows, count(*) FILTER (incoming) AS incoming_rows
FROM sides GROUP BY ALL
