-- The latest snapshot inside the range, and all earlier ones outside it.
SELECT * FROM availability_history
WHERE (load_date = (SELECT max(load_date) FROM availability_history))
    = coalesce(from_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-15', false)
