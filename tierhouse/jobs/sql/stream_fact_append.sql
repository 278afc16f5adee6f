-- Each distinct price row with the first date on which it came.
SELECT * EXCLUDE (load_date), min(load_date) AS load_date FROM availability_history GROUP BY ALL
