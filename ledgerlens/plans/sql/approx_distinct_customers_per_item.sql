-- Distinct customers per item over live lines (exact counts meet any error bound).
WITH live AS (
    SELECT l.order_no, l.line_no, l.inv_mast_uid, l.qty_ordered, l.unit_price, l.disposition,
           h.customer_id, h.contact_id, h.order_date, h.date_created, h.projected_order,
           i.item_id, i.date_created AS item_date_created, i.product_type
    FROM oe_line AS l
    LEFT JOIN oe_hdr AS h ON h.order_no = l.order_no
    LEFT JOIN inv_mast AS i ON i.inv_mast_uid = l.inv_mast_uid
    WHERE i.delete_flag <> 'Y' AND h.delete_flag <> 'Y' AND h.cancel_flag <> 'Y'
      AND l.cancel_flag <> 'Y' AND l.delete_flag <> 'Y' AND l.disposition <> 'C'
)
SELECT inv_mast_uid, count(DISTINCT customer_id) AS customers
FROM live GROUP BY inv_mast_uid
