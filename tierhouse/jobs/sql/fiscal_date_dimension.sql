-- The fiscal calendar over both filled ranges, with weeks counted day by day.
WITH latest AS (
    SELECT max(load_date) AS load_date FROM availability_periods
), days AS (
    SELECT unnest(generate_series(date_trunc('year', least(load_date, DATE '2024-01-01')), DATE '2030-12-31',
                                  INTERVAL 1 DAY))::DATE AS d
    FROM latest
), weeks AS (
    SELECT d,
        sum((day(d) = 1 OR dayname(d) = 'Sunday')::INT) OVER (PARTITION BY year(d), month(d) ORDER BY d) AS of_month,
        sum((dayofyear(d) = 1 OR dayname(d) = 'Sunday')::INT) OVER (PARTITION BY year(d) ORDER BY d) AS of_year
    FROM days
)
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d AS date, day(d) AS day, dayofweek(d) + 1 AS day_of_week,
    dayname(d) AS day_of_week_full_name, strftime(d, '%a') AS day_of_week_short_name, day(d) AS day_of_month,
    dayofyear(d) AS day_of_year, of_month AS week_of_month, of_year AS week_of_year, month(d) AS month,
    monthname(d) AS month_full_name, strftime(d, '%b') AS month_short_name, quarter(d) AS quarter,
    'Q' || quarter(d) AS quarter_short_name, 'Quarter ' || quarter(d) AS quarter_full_name, year(d) AS year,
    strftime(d, '%Y%m')::INT AS year_month, strftime(d, '%b %Y') AS month_year_name, year(d) AS fiscal_year,
    'FY' || year(d) AS fiscal_year_name, month(d) AS fiscal_month, year(d) || '-' || month(d) AS fiscal_year_month,
    strftime(d, '%b-FY%Y') AS fiscal_month_full_name, if(month(d) < 7, 'HY1', 'HY2') AS fiscal_half_year_name,
    quarter(d)::TEXT AS fiscal_quarter, 'Q' || quarter(d) AS fiscal_quarter_short_name,
    'Quarter ' || quarter(d) AS fiscal_quarter_full_name, isodow(d) > 5 AS is_weekend, isodow(d) > 5 AS is_holiday
FROM weeks WHERE year(d) BETWEEN 2024 AND 2026 OR d >= (SELECT load_date FROM latest)
