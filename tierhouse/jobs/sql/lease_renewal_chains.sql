-- Chains followed forward from every lease without a predecessor; the leases never met are looped.
WITH RECURSIVE leases AS (
    SELECT lease_id, max(prior_lease_id) AS prior FROM bronze_leases WHERE lease_id IS NOT NULL GROUP BY lease_id
), chains AS (
    SELECT lease_id, lease_id AS first_lease_id, 0 AS renewals FROM leases l
    WHERE NOT EXISTS (SELECT 1 FROM leases p WHERE p.lease_id = l.prior)
    UNION ALL
    SELECT l.lease_id, first_lease_id, renewals + 1 FROM chains c JOIN leases l ON l.prior = c.lease_id
)
SELECT lease_id, first_lease_id, renewals, renewals IS NULL AS looped FROM leases LEFT JOIN chains USING (lease_id)
