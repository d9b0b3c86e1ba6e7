-- Discovery file rows for a payables provider: eligible vendors with cleared payments in 2025.
WITH eligible AS (
SELECT DISTINCT v.vendor_id, v.company_id, v.class_1id
FROM vendor AS v
JOIN address AS a ON a.id = v.vendor_id
JOIN payments AS p ON p.vendor_id = v.vendor_id AND p.company_no = v.company_id
WHERE upper(rtrim(v.class_1id)) IN ('ACH', 'CHECK', 'CREDITC') AND p.void <> 'Y' AND p.bank_no = 1
),
totals AS (
    SELECT vendor_id, count(*) AS payment_count, sum(check_amount) AS amount
    FROM payments WHERE cleared_bank = 'Y' AND year(check_date) = 2025 GROUP BY vendor_id
),
remit AS (
SELECT v.vendor_id,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE CASE WHEN a.mail_address1 IS NOT NULL AND trim(a.mail_address1) <> '' THEN a.mail_address1 ELSE a.mail_address2 END END AS address_1,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE CASE WHEN a.mail_address2 IS NOT NULL AND trim(a.mail_address2) <> '' THEN a.mail_address2 ELSE '' END END AS address_2,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.mail_city END AS city,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.mail_state END AS state,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.mail_postal_code END AS postal_code,
       CASE WHEN (upper(rtrim(v.class_1id)) = 'ACH' AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)) THEN NULL ELSE a.central_phone_number END AS telephone, a.name, a.email_address
FROM vendor AS v JOIN address AS a ON a.id = v.vendor_id
)
SELECT DISTINCT e.vendor_id, r.name, r.address_1, r.address_2, r.city, r.state, r.postal_code,
       r.telephone, r.email_address, t.payment_count, 'Y' AS current_vendor,
       CAST(t.amount AS DECIMAL(29,4)) AS amount,
       CASE upper(rtrim(e.class_1id)) WHEN 'ACH' THEN 'ACH' WHEN 'CHECK' THEN 'Check'
            WHEN 'CREDITC' THEN 'Card' END AS payment_method
FROM eligible AS e
JOIN totals AS t ON t.vendor_id = e.vendor_id
JOIN remit AS r ON r.vendor_id = e.vendor_id
ORDER BY e.vendor_id
