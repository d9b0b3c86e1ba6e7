-- Vendors without an address row or without a usable street line.
SELECT v.vendor_id, v.class_1id,
       CASE WHEN a.id IS NULL THEN 'no_address' ELSE 'no_street' END AS issue
FROM vendor AS v LEFT JOIN address AS a ON a.id = v.vendor_id
WHERE a.id IS NULL
   OR ((a.mail_address1 IS NULL OR trim(a.mail_address1) = '')
       AND (a.mail_address2 IS NULL OR trim(a.mail_address2) = ''))
