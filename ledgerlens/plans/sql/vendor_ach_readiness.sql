-- Per ACH vendor with an address: can its remit address come from its lowest ACH contact?
WITH first_contact AS (
    SELECT vendor_id, min(contact_id) AS contact_id FROM vendor_ach_contacts GROUP BY vendor_id
)
SELECT v.vendor_id, v.class_1id, fc.contact_id, c.address_id,
       CASE WHEN fc.contact_id IS NULL THEN 'no_contact'
            WHEN c.id IS NULL THEN 'unknown_contact'
            WHEN a.id IS NULL THEN 'no_address'
            WHEN NOT ((a.mail_address1 IS NOT NULL AND trim(a.mail_address1) <> '')
                      OR (a.mail_address2 IS NOT NULL AND trim(a.mail_address2) <> '')) THEN 'no_street'
            ELSE 'ready' END AS status
FROM vendor AS v
LEFT JOIN first_contact AS fc ON fc.vendor_id = v.vendor_id
LEFT JOIN contacts AS c ON c.id = fc.contact_id
LEFT JOIN address AS a ON a.id = c.address_id
WHERE upper(rtrim(v.class_1id)) = 'ACH'
  AND EXISTS (SELECT 1 FROM address AS own WHERE own.id = v.vendor_id)
