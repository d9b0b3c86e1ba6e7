-- Items sold below their lowest undeleted supplier cost on live lines entered in the usage window,
-- with the lines, their quantity and the margin lost, summed line by line.
WITH costs AS (
    SELECT inv_mast_uid, min(cost) AS lowest_cost
    FROM inventory_supplier
    WHERE delete_flag <> 'Y' AND cost IS NOT NULL
    GROUP BY inv_mast_uid
)
SELECT i.inv_mast_uid, i.item_id, c.lowest_cost, count(*) AS lines,
       CAST(sum(l.qty_ordered) AS DECIMAL(29,4)) AS qty_ordered,
       CAST(sum(CAST(l.qty_ordered AS DECIMAL(18,4)) * CAST(c.lowest_cost - l.unit_price AS DECIMAL(18,4)))
            AS DECIMAL(38,8)) AS lost_margin
FROM oe_line AS l
JOIN oe_hdr AS h ON h.order_no = l.order_no
JOIN inv_mast AS i ON i.inv_mast_uid = l.inv_mast_uid
JOIN costs AS c ON c.inv_mast_uid = l.inv_mast_uid
WHERE i.delete_flag <> 'Y' AND h.delete_flag <> 'Y' AND h.cancel_flag <> 'Y'
  AND l.cancel_flag <> 'Y' AND l.delete_flag <> 'Y' AND l.disposition <> 'C'
  AND h.date_created BETWEEN TIMESTAMP '2024-01-01 00:00:00'
                         AND CAST(CAST(TIMESTAMP '2027-01-01 00:00:00' AS DATE) + 1 AS TIMESTAMP)
  AND l.qty_ordered IS NOT NULL AND l.unit_price < c.lowest_cost
GROUP BY i.inv_mast_uid, i.item_id, c.lowest_cost
