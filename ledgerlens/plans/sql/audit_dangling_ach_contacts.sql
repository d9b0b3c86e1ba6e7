-- ACH contact pairs naming an unknown contact or vendor.
SELECT * FROM (
    SELECT vc.vendor_id, vc.contact_id,
           CASE WHEN c.id IS NULL AND v.vendor_id IS NULL THEN 'both'
                WHEN c.id IS NULL THEN 'contact' WHEN v.vendor_id IS NULL THEN 'vendor' END AS missing,
           count(*) AS copies
    FROM vendor_ach_contacts AS vc
    LEFT JOIN contacts AS c ON c.id = vc.contact_id
    LEFT JOIN vendor AS v ON v.vendor_id = vc.vendor_id
    GROUP BY vc.vendor_id, vc.contact_id, c.id, v.vendor_id
) WHERE missing IS NOT NULL
