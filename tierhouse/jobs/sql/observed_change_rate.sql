-- Bag differences between each snapshot and the one before it.
WITH steps AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_date,
        lag(count(*)) OVER (ORDER BY load_date) AS previous_rows
    FROM availability_history GROUP BY load_date
), shifted AS (
    SELECT h.* REPLACE (s.load_date AS load_date) FROM availability_history h JOIN steps s ON s.previous_date = h.load_date
), added AS (
    SELECT * FROM availability_history EXCEPT ALL SELECT * FROM shifted
), removed AS (
    SELECT * FROM shifted EXCEPT ALL SELECT * FROM availability_history
), changes AS (
    SELECT *, (SELECT count(*) FROM added a WHERE a.load_date = s.load_date) AS added_rows,
        (SELECT count(*) FROM removed r WHERE r.load_date = s.load_date) AS removed_rows
    FROM steps s WHERE previous_date IS NOT NULL
)
SELECT *, 100 * (added_rows + removed_rows) / previous_rows / (load_date - previous_date) AS daily_change_percent,
    (added_rows + removed_rows) * 200 * 2 / 1048576 / (load_date - previous_date) AS daily_log_mb
FROM changes
