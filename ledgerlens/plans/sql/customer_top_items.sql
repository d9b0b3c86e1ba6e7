-- Each customer's five items with the largest live quantity in the trailing year.
WITH live AS (
    SELECT l.order_no, l.line_no, l.inv_mast_uid, l.qty_ordered, l.unit_price, l.disposition,
           h.customer_id, h.contact_id, h.order_date, h.date_created, h.projected_order,
           i.item_id, i.date_created AS item_date_created, i.product_type
    FROM oe_line AS l
    LEFT JOIN oe_hdr AS h ON h.order_no = l.order_no
    LEFT JOIN inv_mast AS i ON i.inv_mast_uid = l.inv_mast_uid
    WHERE i.delete_flag <> 'Y' AND h.delete_flag <> 'Y' AND h.cancel_flag <> 'Y'
      AND l.cancel_flag <> 'Y' AND l.delete_flag <> 'Y' AND l.disposition <> 'C'
),
per_pair AS (
    SELECT customer_id, inv_mast_uid, item_id, sum(qty_ordered) AS qty
    FROM live WHERE order_date BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR AND TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY customer_id, inv_mast_uid, item_id
    HAVING sum(qty_ordered) IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY qty DESC, inv_mast_uid) AS item_rank
    FROM per_pair
)
SELECT customer_id, inv_mast_uid, item_id, CAST(qty AS DECIMAL(29,4)) AS qty,
       CAST(item_rank AS BIGINT) AS item_rank
FROM ranked WHERE item_rank <= 5
