-- The reporting calendar for 2024 to 2040, with the price rows that start on each day.
WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2040-12-31', INTERVAL 1 DAY))::DATE AS d
), weeks AS (
    SELECT d, sum((dayofyear(d) = 1 OR dayname(d) = 'Sunday')::INT) OVER (PARTITION BY year(d) ORDER BY d) AS week
    FROM days
)
SELECT strftime(d, '%Y%m%d') AS date_key, d AS date, year(d) AS year, year(d) * 100 + month(d) AS month_sort,
    month(d) AS month_num, monthname(d) AS month, strftime(d, '%b %Y') AS month_year, last_day(d) AS end_of_month,
    quarter(d) AS quarter_num, 'Q' || quarter(d) AS quarter, 'Q' || quarter(d) || ' ' || year(d) AS quarter_year,
    year(d) * 100 + quarter(d) AS quarter_sort, (date_trunc('quarter', d) + INTERVAL 3 MONTH)::DATE - 1 AS end_of_quarter,
    isodow(d) AS week_day_sort, dayname(d) AS week_day, d + (5 - dayofweek(d))::INT AS end_of_week,
    week AS week_num, year(d) * 100 + week AS week_sort,
    (SELECT count(*) FROM availability_history WHERE from_date = d) AS price_rows
FROM weeks
