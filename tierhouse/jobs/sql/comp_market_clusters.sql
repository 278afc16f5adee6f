-- Every property that each property can reach along the latest links.
WITH RECURSIVE pairs AS (
    SELECT comp_id, subject_id FROM comp_portfolio WHERE load_date = (SELECT max(load_date) FROM comp_portfolio)
), links AS (
    SELECT comp_id AS a, subject_id AS b FROM pairs UNION SELECT subject_id, comp_id FROM pairs
), reach AS (
    SELECT a AS property_id, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT property_id, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT property_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY property_id
