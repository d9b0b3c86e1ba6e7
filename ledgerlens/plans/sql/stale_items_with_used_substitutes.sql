-- Stale items with an undeleted substitute link to an item used in the window.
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
per_item AS (
    SELECT inv_mast_uid, max(date_created) AS latest,
           bool_or(coalesce(date_created BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND CAST(CAST(TIMESTAMP '2027-01-01 00:00:00' AS DATE) + 1 AS TIMESTAMP), false)) AS used
    FROM live GROUP BY inv_mast_uid
),
stale AS (
    SELECT p.inv_mast_uid, i.item_id, CAST(p.latest AS DATE) AS latest_order
    FROM per_item AS p JOIN inv_mast AS i ON i.inv_mast_uid = p.inv_mast_uid
    WHERE NOT p.used
),
used AS (
    SELECT p.inv_mast_uid, i.item_id
    FROM per_item AS p JOIN inv_mast AS i ON i.inv_mast_uid = p.inv_mast_uid
    WHERE p.used
)
SELECT DISTINCT s.inv_mast_uid, s.item_id, s.latest_order, u.inv_mast_uid AS sub_inv_mast_uid,
       u.item_id AS sub_item_id
FROM stale AS s
JOIN inv_sub AS b ON b.inv_mast_uid = s.inv_mast_uid
JOIN used AS u ON u.inv_mast_uid = b.sub_inv_mast_uid
WHERE b.delete_flag <> 'Y'
