-- Substitutes and stock limits of primary-sourced items for every supplier at the hub.
WITH sourcing AS (
    SELECT i.inv_mast_uid, i.item_id, il.location_id, s.supplier_id, s.inventory_supplier_uid,
           il.sales_discount_group, i.discontinued_date, il.stockable, il.inv_min, il.inv_max
    FROM inv_mast AS i
    JOIN inv_loc AS il ON il.inv_mast_uid = i.inv_mast_uid
    JOIN inventory_supplier AS s ON s.inv_mast_uid = i.inv_mast_uid
    JOIN inventory_supplier_x_loc AS x
      ON x.inventory_supplier_uid = s.inventory_supplier_uid AND x.location_id = il.location_id
    WHERE x.primary_supplier = 'Y' AND i.delete_flag <> 'Y' AND il.delete_flag <> 'Y'
      AND s.delete_flag <> 'Y'
)
SELECT s.supplier_id, s.item_id AS primary_item_id, t.item_id AS sub_item_id, b.sub_desc, s.stockable, s.inv_min, s.inv_max
FROM sourcing AS s
JOIN inv_sub AS b ON b.inv_mast_uid = s.inv_mast_uid
LEFT JOIN inv_mast AS t ON t.inv_mast_uid = b.sub_inv_mast_uid
WHERE b.delete_flag <> 'Y' AND s.location_id = 13
