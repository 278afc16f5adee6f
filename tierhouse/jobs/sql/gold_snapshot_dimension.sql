-- Every row of the latest snapshot.
SELECT * FROM rental_properties WHERE load_date = (SELECT max(load_date) FROM rental_properties)
