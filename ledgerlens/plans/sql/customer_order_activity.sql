-- Orders, projected orders, contacts and last order per customer in the trailing year.
SELECT customer_id, count(*) AS orders, count(CASE WHEN projected_order = 'Y' THEN 1 END) AS projected,
       count(DISTINCT contact_id) AS contacts, max(order_date) AS last_order_date
FROM oe_hdr
WHERE order_date BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR AND TIMESTAMP '2026-07-01 00:00:00' AND delete_flag <> 'Y'
GROUP BY customer_id
