-- Live primary links at the hub with the hub stock row's discontinued flag.
WITH hub_status AS (
    SELECT s.inv_mast_uid, s.supplier_id, x.primary_supplier, il.discontinued
    FROM inventory_supplier AS s
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    LEFT JOIN inv_loc AS il ON il.inv_mast_uid = s.inv_mast_uid AND il.location_id = 13
    WHERE s.delete_flag = 'N' AND x.location_id = 13 AND x.primary_supplier = 'Y'
)
SELECT inv_mast_uid, supplier_id, primary_supplier, discontinued FROM hub_status
