-- Stock rows above their maximum, with the excess valued at the cost of the lowest-uid undeleted
-- primary link at the same location.
WITH primary_links AS (
    SELECT s.inv_mast_uid, x.location_id, s.supplier_id, s.cost,
           row_number() OVER (PARTITION BY s.inv_mast_uid, x.location_id
                              ORDER BY s.inventory_supplier_uid) AS pick
    FROM inventory_supplier AS s
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    WHERE s.delete_flag <> 'Y' AND x.primary_supplier = 'Y'
)
SELECT il.location_id, il.inv_mast_uid, im.item_id, il.discontinued, il.qty_on_hand, il.inv_max,
       CAST(il.qty_on_hand - il.inv_max AS DECIMAL(20,4)) AS excess_qty, p.supplier_id, p.cost,
       CAST(CAST(il.qty_on_hand - il.inv_max AS DECIMAL(18,4)) * CAST(p.cost AS DECIMAL(18,4))
            AS DECIMAL(38,8)) AS excess_value
FROM inv_loc AS il
JOIN inv_mast AS im ON im.inv_mast_uid = il.inv_mast_uid
LEFT JOIN primary_links AS p
  ON p.inv_mast_uid = il.inv_mast_uid AND p.location_id = il.location_id AND p.pick = 1
WHERE il.delete_flag <> 'Y' AND im.delete_flag <> 'Y' AND il.qty_on_hand > il.inv_max
