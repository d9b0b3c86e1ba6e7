-- Cleared payment count and amount per vendor and year.
SELECT vendor_id, CAST(year(check_date) AS INTEGER) AS year, count(*) AS payment_count,
       CAST(sum(check_amount) AS DECIMAL(29,4)) AS amount
FROM payments WHERE cleared_bank = 'Y'
GROUP BY vendor_id, year(check_date)
