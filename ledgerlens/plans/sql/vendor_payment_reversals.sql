-- Per vendor and year with a reversal: non-void payments, negative ones and their sum and share.
SELECT vendor_id, year(check_date) AS year, count(*) AS payments,
       count(*) FILTER (WHERE check_amount < 0) AS reversals,
       CAST(sum(check_amount) FILTER (WHERE check_amount < 0) AS DECIMAL(29,4)) AS reversed_amount,
       count(*) FILTER (WHERE check_amount < 0) / count(*) AS reversal_share
FROM payments
WHERE void <> 'Y'
GROUP BY vendor_id, year(check_date)
HAVING count(*) FILTER (WHERE check_amount < 0) > 0
