-- Count and sum of cleared payments per vendor in one calendar year.
SELECT vendor_id, count(*) AS payment_count, CAST(sum(check_amount) AS DECIMAL(29,4)) AS amount
FROM payments
WHERE cleared_bank = 'Y' AND year(check_date) = 2025
GROUP BY vendor_id
