-- Remit fields where ACH vendors take their lowest ACH contact's address.
WITH first_contact AS (
    SELECT vendor_id, min(contact_id) AS contact_id FROM vendor_ach_contacts GROUP BY vendor_id
),
chosen AS (
    SELECT v.vendor_id,
           CASE WHEN upper(rtrim(v.class_1id)) = 'ACH' THEN ca.id ELSE v.vendor_id END AS address_id
    FROM vendor AS v
    JOIN address AS own ON own.id = v.vendor_id
    LEFT JOIN first_contact AS fc ON fc.vendor_id = v.vendor_id
    LEFT JOIN contacts AS c ON c.id = fc.contact_id
    LEFT JOIN address AS ca ON ca.id = c.address_id
)
SELECT ch.vendor_id, CASE WHEN a.mail_address1 IS NOT NULL AND trim(a.mail_address1) <> '' THEN a.mail_address1 ELSE a.mail_address2 END AS address_1, CASE WHEN a.id IS NULL THEN NULL ELSE CASE WHEN a.mail_address2 IS NOT NULL AND trim(a.mail_address2) <> '' THEN a.mail_address2 ELSE '' END END AS address_2,
       a.mail_city AS city, a.mail_state AS state, a.mail_postal_code AS postal_code,
       a.central_phone_number AS telephone
FROM chosen AS ch LEFT JOIN address AS a ON a.id = ch.address_id
