-- Vendors, cleared payments and amount per payment method in 2025.
SELECT CASE WHEN upper(rtrim(v.class_1id)) = 'CREDITC' THEN 'CARD' ELSE upper(rtrim(v.class_1id)) END AS payment_method,
       count(DISTINCT p.vendor_id) AS vendors, count(*) AS payment_count,
       CAST(sum(p.check_amount) AS DECIMAL(29,4)) AS amount
FROM payments AS p JOIN vendor AS v ON v.vendor_id = p.vendor_id
WHERE p.cleared_bank = 'Y' AND year(p.check_date) = 2025
GROUP BY 1
