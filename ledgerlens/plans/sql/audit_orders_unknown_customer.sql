-- Customer ids on orders without an address row.
SELECT customer_id, count(*) AS orders, min(date_created) AS first_order, max(date_created) AS last_order
FROM oe_hdr AS h
WHERE NOT EXISTS (SELECT 1 FROM address AS a WHERE a.id = h.customer_id)
GROUP BY customer_id
