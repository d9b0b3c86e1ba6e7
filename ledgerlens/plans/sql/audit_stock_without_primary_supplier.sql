-- Undeleted stock rows whose item has no live primary link at the location.
SELECT DISTINCT il.inv_mast_uid, il.location_id
FROM inv_loc AS il
WHERE il.delete_flag <> 'Y'
  AND NOT EXISTS (
    SELECT 1 FROM inventory_supplier AS s
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    WHERE s.inv_mast_uid = il.inv_mast_uid AND x.location_id = il.location_id
      AND s.delete_flag <> 'Y' AND x.primary_supplier = 'Y')
