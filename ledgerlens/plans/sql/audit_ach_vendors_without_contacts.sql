-- ACH vendors without any ACH contact row.
SELECT vendor_id, company_id, class_1id FROM vendor AS v
WHERE upper(rtrim(class_1id)) = 'ACH'
  AND NOT EXISTS (SELECT 1 FROM vendor_ach_contacts AS vc WHERE vc.vendor_id = v.vendor_id)
