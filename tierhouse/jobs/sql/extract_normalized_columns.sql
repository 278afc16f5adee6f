-- The contacts with binary columns as hex and without their unsupported columns.
SELECT contact_no, hex(company_id) AS company_id_hex, full_name, email, hex(badge) AS badge_hex, remarks, photo,
    modified_at
FROM crm_contacts
