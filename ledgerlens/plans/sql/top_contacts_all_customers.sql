-- Every customer's five most active contacts in the trailing year.
WITH counts AS (
    SELECT h.customer_id, h.contact_id, c.first_name, c.last_name, a.name, count(h.order_no) AS order_count
    FROM oe_hdr AS h
    JOIN contacts AS c ON c.id = h.contact_id
    JOIN address AS a ON a.id = c.address_id
    WHERE h.order_date BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR AND TIMESTAMP '2026-07-01 00:00:00'
      AND h.projected_order <> 'Y' AND c.delete_flag <> 'Y' AND a.delete_flag <> 'Y'
    GROUP BY h.customer_id, h.contact_id, c.first_name, c.last_name, a.name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_count DESC, contact_id) AS contact_rank
    FROM counts
)
SELECT customer_id, name, contact_id, first_name, last_name, order_count,
       CAST(contact_rank AS BIGINT) AS contact_rank
FROM ranked WHERE contact_rank <= 5
ORDER BY customer_id, contact_rank
