-- Monthly non-projected order counts per customer and contact.
SELECT customer_id, contact_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders
FROM oe_hdr
WHERE projected_order <> 'Y' AND contact_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id, contact_id, date_trunc('month', order_date)
