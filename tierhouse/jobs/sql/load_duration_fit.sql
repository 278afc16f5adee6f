-- Least squares of run time on millions of inserted rows.
WITH points AS (
    SELECT process_name, insert_count / 1e6 AS x, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS y
    FROM (SELECT DISTINCT * FROM load_log)
    WHERE status = 'Success' AND insert_count IS NOT NULL AND end_time >= start_time
)
SELECT process_name, count(*) AS runs,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base_seconds,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS seconds_per_million,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY process_name
