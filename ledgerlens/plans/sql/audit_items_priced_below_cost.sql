-- Undeleted items priced below the cost of an undeleted supplier link that is primary somewhere,
-- with the number of distinct locations where that link is primary.
SELECT im.inv_mast_uid, im.item_id, s.inventory_supplier_uid, s.supplier_id, im.price1, s.cost,
       im.price1 - s.cost AS margin,
       (SELECT count(DISTINCT x.location_id) FROM inventory_supplier_x_loc AS x
        WHERE x.inventory_supplier_uid = s.inventory_supplier_uid AND x.primary_supplier = 'Y')
           AS primary_locations
FROM inv_mast AS im
JOIN inventory_supplier AS s ON s.inv_mast_uid = im.inv_mast_uid
WHERE im.delete_flag <> 'Y' AND s.delete_flag <> 'Y' AND s.cost > im.price1
  AND EXISTS (SELECT 1 FROM inventory_supplier_x_loc AS x
              WHERE x.inventory_supplier_uid = s.inventory_supplier_uid AND x.primary_supplier = 'Y')
