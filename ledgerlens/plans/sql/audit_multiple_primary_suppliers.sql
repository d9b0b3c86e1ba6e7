-- Item and location pairs with two or more primary supplier links.
SELECT s.inv_mast_uid, x.location_id, count(DISTINCT s.inventory_supplier_uid) AS primary_links,
       count(DISTINCT s.supplier_id) AS suppliers
FROM inventory_supplier_x_loc AS x
JOIN inventory_supplier AS s ON s.inventory_supplier_uid = x.inventory_supplier_uid
WHERE x.primary_supplier = 'Y' AND (s.delete_flag IS NULL OR s.delete_flag <> 'Y')
GROUP BY s.inv_mast_uid, x.location_id
HAVING count(DISTINCT s.inventory_supplier_uid) >= 2
