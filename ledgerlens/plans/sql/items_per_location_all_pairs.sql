-- Price and attribute sheets of every supplier and location pair.
WITH hub_status AS (
    SELECT s.inv_mast_uid, s.supplier_id, x.primary_supplier, il.discontinued
    FROM inventory_supplier AS s
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    LEFT JOIN inv_loc AS il ON il.inv_mast_uid = s.inv_mast_uid AND il.location_id = 13
    WHERE s.delete_flag = 'N' AND x.location_id = 13 AND x.primary_supplier = 'Y'
)
SELECT x.location_id, i.item_id, i.item_desc, trim(coalesce(s.supplier_part_no, '')) AS supplier_part_no,
       i.product_type, CAST(i.price1 AS DOUBLE) AS price1, CAST(i.price2 AS DOUBLE) AS price2,
       CAST(i.price3 AS DOUBLE) AS price3, CAST(i.price4 AS DOUBLE) AS price4, i.extended_desc,
       i.default_sales_discount_group, il.stockable, s.supplier_id, il.delete_flag, hs.discontinued,
       i.class_id2, i.class_id3, i.class_id4, i.class_id5
FROM inv_mast AS i
JOIN inventory_supplier AS s ON s.inv_mast_uid = i.inv_mast_uid
JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
LEFT JOIN inv_loc AS il ON il.inv_mast_uid = i.inv_mast_uid AND il.location_id = x.location_id
LEFT JOIN hub_status AS hs ON hs.inv_mast_uid = i.inv_mast_uid
WHERE i.delete_flag <> 'Y' AND x.primary_supplier <> 'N'
