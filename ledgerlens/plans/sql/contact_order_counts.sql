-- Non-projected orders per listed customer and contact in the trailing year.
WITH counts AS (
    SELECT h.customer_id, h.contact_id, c.first_name, c.last_name, a.name, count(h.order_no) AS order_count
    FROM oe_hdr AS h
    JOIN contacts AS c ON c.id = h.contact_id
    JOIN address AS a ON a.id = c.address_id
    WHERE h.customer_id IN (1000000, 1000001, 1000002) AND h.order_date BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR AND TIMESTAMP '2026-07-01 00:00:00'
      AND h.projected_order <> 'Y' AND c.delete_flag <> 'Y' AND a.delete_flag <> 'Y'
    GROUP BY h.customer_id, h.contact_id, c.first_name, c.last_name, a.name
)
SELECT customer_id, contact_id, first_name, last_name, name, order_count FROM counts
