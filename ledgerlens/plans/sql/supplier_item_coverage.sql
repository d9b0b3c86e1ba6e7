-- Items linked, items primarily sourced and primary locations per supplier.
SELECT s.supplier_id, count(DISTINCT s.inv_mast_uid) AS linked_items,
       count(DISTINCT CASE WHEN x.inventory_supplier_uid IS NOT NULL THEN s.inv_mast_uid END) AS primary_items,
       count(DISTINCT x.location_id) AS primary_locations
FROM inventory_supplier AS s
LEFT JOIN inventory_supplier_x_loc AS x
  ON x.inventory_supplier_uid = s.inventory_supplier_uid AND x.primary_supplier = 'Y'
WHERE s.delete_flag <> 'Y'
GROUP BY s.supplier_id
