WITH current AS (
    SELECT inv_mast_uid FROM inv_mast
    WHERE delete_flag <> 'Y' AND (discontinued_date IS NULL OR discontinued_date > TIMESTAMP '2027-01-01')
),
supplied AS (
    SELECT DISTINCT inv_mast_uid, supplier_id FROM inventory_supplier JOIN current USING (inv_mast_uid) WHERE delete_flag <> 'Y'
),
judged AS (
    SELECT s.*, count(*) OVER (PARTITION BY inv_mast_uid) = 1 AS sole,
           EXISTS (SELECT 1 FROM inv_sub AS l JOIN supplied AS o ON o.inv_mast_uid = l.sub_inv_mast_uid
                   WHERE l.inv_mast_uid = s.inv_mast_uid AND l.delete_flag <> 'Y' AND o.supplier_id <> s.supplier_id) AS covered
    FROM supplied AS s
),
sold AS (
    SELECT l.inv_mast_uid, sum(CAST(l.qty_ordered AS DECIMAL(19, 4)) * CAST(l.unit_price AS DECIMAL(19, 4))) AS value
    FROM oe_line AS l JOIN oe_hdr AS h USING (order_no)
    WHERE year(h.date_created) = 2026 AND h.delete_flag <> 'Y' AND l.delete_flag <> 'Y'
      AND h.cancel_flag <> 'Y' AND l.cancel_flag <> 'Y' AND l.disposition <> 'C'
    GROUP BY l.inv_mast_uid
)
SELECT supplier_id, count(*) AS items, count(*) FILTER (sole) AS sole_source_items,
       count(*) FILTER (sole AND NOT covered) AS exposed_items,
       CAST(coalesce(sum(value) FILTER (sole AND NOT covered), 0) AS DECIMAL(38, 8)) AS exposed_value
FROM judged LEFT JOIN sold USING (inv_mast_uid)
GROUP BY supplier_id
