-- Stale items that still hold stock, per location, with the quantity on hand.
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
used AS (SELECT DISTINCT inv_mast_uid FROM live WHERE date_created BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND CAST(CAST(TIMESTAMP '2027-01-01 00:00:00' AS DATE) + 1 AS TIMESTAMP)),
stale AS (
    SELECT i.inv_mast_uid, i.item_id, CAST(max(l.date_created) AS DATE) AS latest_order
    FROM inv_mast AS i
    JOIN live AS l ON l.inv_mast_uid = i.inv_mast_uid
    WHERE NOT EXISTS (SELECT 1 FROM used AS u WHERE u.inv_mast_uid = i.inv_mast_uid)
    GROUP BY i.inv_mast_uid, i.item_id
)
SELECT s.inv_mast_uid, s.item_id, il.location_id, il.qty_on_hand, s.latest_order
FROM stale AS s
JOIN inv_loc AS il ON il.inv_mast_uid = s.inv_mast_uid
WHERE il.delete_flag <> 'Y' AND il.qty_on_hand > 0
