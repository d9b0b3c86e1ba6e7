-- Every undeleted item classified as used, stale or never ordered.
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
)
SELECT i.inv_mast_uid, i.item_id,
       CASE WHEN p.used THEN 'used' WHEN p.inv_mast_uid IS NOT NULL THEN 'stale' ELSE 'never' END AS status,
       CAST(p.latest AS DATE) AS latest_order
FROM inv_mast AS i LEFT JOIN per_item AS p ON p.inv_mast_uid = i.inv_mast_uid
WHERE i.delete_flag <> 'Y'
