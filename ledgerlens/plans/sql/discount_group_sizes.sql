-- Current primary-sourced items and suppliers per location and stock discount group.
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
SELECT location_id, sales_discount_group, count(DISTINCT inv_mast_uid) AS items,
       count(DISTINCT supplier_id) AS suppliers, count(*) AS sourcing_rows
FROM sourcing
WHERE discontinued_date > TIMESTAMP '2027-01-01 00:00:00' OR discontinued_date IS NULL
GROUP BY location_id, sales_discount_group
