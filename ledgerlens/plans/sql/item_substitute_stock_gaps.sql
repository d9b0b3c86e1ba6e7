-- Primary-sourced items whose undeleted substitute has no undeleted stock row at the location.
WITH sourcing AS (
    SELECT DISTINCT i.inv_mast_uid, i.item_id, il.location_id
    FROM inv_mast AS i
    JOIN inv_loc AS il ON il.inv_mast_uid = i.inv_mast_uid
    JOIN inventory_supplier AS s ON s.inv_mast_uid = i.inv_mast_uid
    JOIN inventory_supplier_x_loc AS x
      ON x.inventory_supplier_uid = s.inventory_supplier_uid AND x.location_id = il.location_id
    WHERE x.primary_supplier = 'Y' AND i.delete_flag <> 'Y' AND il.delete_flag <> 'Y'
      AND s.delete_flag <> 'Y'
)
SELECT DISTINCT so.location_id, so.inv_mast_uid, so.item_id, b.sub_inv_mast_uid
FROM sourcing AS so
JOIN inv_sub AS b ON b.inv_mast_uid = so.inv_mast_uid
WHERE b.delete_flag <> 'Y' AND b.sub_inv_mast_uid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inv_loc AS st
                  WHERE st.inv_mast_uid = b.sub_inv_mast_uid AND st.location_id = so.location_id
                    AND st.delete_flag <> 'Y')
