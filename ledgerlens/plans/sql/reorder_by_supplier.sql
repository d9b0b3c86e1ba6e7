-- Reorder totals per location and primary supplier over the stock rows below their minimum.
WITH primary_links AS (
    SELECT s.inv_mast_uid, x.location_id, s.supplier_id, s.cost,
           row_number() OVER (PARTITION BY s.inv_mast_uid, x.location_id
                              ORDER BY s.inventory_supplier_uid) AS pick
    FROM inventory_supplier AS s
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    WHERE s.delete_flag <> 'Y' AND x.primary_supplier = 'Y'
), short AS (
    SELECT il.location_id, il.inv_mast_uid,
           CAST(CASE WHEN il.inv_max IS NOT NULL AND il.inv_max > il.inv_min THEN il.inv_max
                     ELSE il.inv_min END - il.qty_on_hand AS DECIMAL(20,4)) AS reorder_qty
    FROM inv_loc AS il
    JOIN inv_mast AS im ON im.inv_mast_uid = il.inv_mast_uid
    WHERE il.delete_flag <> 'Y' AND il.stockable = 'Y' AND il.discontinued <> 'Y'
      AND il.qty_on_hand < il.inv_min AND im.delete_flag <> 'Y'
)
SELECT s.location_id, p.supplier_id, count(*) AS stock_rows, count(DISTINCT s.inv_mast_uid) AS items,
       CAST(sum(s.reorder_qty) AS DECIMAL(30,4)) AS reorder_qty,
       CAST(sum(CAST(s.reorder_qty AS DECIMAL(18,4)) * CAST(p.cost AS DECIMAL(18,4))) AS DECIMAL(38,8))
           AS reorder_value
FROM short AS s
LEFT JOIN primary_links AS p
  ON p.inv_mast_uid = s.inv_mast_uid AND p.location_id = s.location_id AND p.pick = 1
GROUP BY s.location_id, p.supplier_id
