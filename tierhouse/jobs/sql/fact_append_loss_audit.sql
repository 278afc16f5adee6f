-- Each price row against the first dates of its content, overall and under its own key.
WITH contents AS (
    SELECT *, concat_ws('||', from_date, to_date, price, max_price, effective_price, max_effective_price) AS content
    FROM availability_history
), marked AS (
    SELECT load_date, load_date > min(load_date) OVER (PARTITION BY content) AS seen,
        load_date > min(load_date) OVER (PARTITION BY content, building_availability_id, period_id) AS seen_here
    FROM contents
)
SELECT load_date, count(*) AS offered, count(*) FILTER (NOT seen) AS appended, count(*) FILTER (seen_here) AS resent,
    count(*) FILTER (seen AND NOT seen_here) AS lost
FROM marked GROUP BY load_date
