-- Vendors with a supported method and a non-void payment from bank 1 of their company.
SELECT DISTINCT v.vendor_id, v.company_id, v.class_1id
FROM vendor AS v
JOIN address AS a ON a.id = v.vendor_id
JOIN payments AS p ON p.vendor_id = v.vendor_id AND p.company_no = v.company_id
WHERE upper(rtrim(v.class_1id)) IN ('ACH', 'CHECK', 'CREDITC') AND p.void <> 'Y' AND p.bank_no = 1
