-- Payment totals per vendor id without a vendor row.
SELECT vendor_id, count(*) AS payments, CAST(sum(check_amount) AS DECIMAL(29,4)) AS amount,
       min(check_date) AS first_date, max(check_date) AS last_date
FROM payments AS p
WHERE NOT EXISTS (SELECT 1 FROM vendor AS v WHERE v.vendor_id = p.vendor_id)
GROUP BY vendor_id
