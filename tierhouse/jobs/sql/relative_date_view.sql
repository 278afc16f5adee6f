-- Every calendar day, labelled relative to the latest load date.
WITH days AS (
    SELECT today, unnest(generate_series(DATE '2024-01-01', DATE '2040-12-31', INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT coalesce(max(load_date), current_date) AS today FROM availability_periods)
)
SELECT d AS date, if(d > today, 'Yes', 'No') AS future_date_flag, d - today AS relative_days,
    if(last_day(d) = last_day(today), 'Current Month', strftime(d, '%b %Y')) AS month_display,
    if(year(d) = year(today), 'Current Year', year(d)::TEXT) AS year_display
FROM days
