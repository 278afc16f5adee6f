-- The last source that existed.
SELECT * FROM availability_periods
