-- Six remit fields per vendor, blanked for ACH vendors without an ACH contact.
SELECT v.vendor_id,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE CASE WHEN a.mail_address1 IS NOT NULL AND trim(a.mail_address1) <> '' THEN a.mail_address1 ELSE a.mail_address2 END END AS address_1,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE CASE WHEN a.mail_address2 IS NOT NULL AND trim(a.mail_address2) <> '' THEN a.mail_address2 ELSE '' END END AS address_2,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.mail_city END AS city,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.mail_state END AS state,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.mail_postal_code END AS postal_code,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.central_phone_number END AS telephone
FROM vendor AS v JOIN address AS a ON a.id = v.vendor_id
