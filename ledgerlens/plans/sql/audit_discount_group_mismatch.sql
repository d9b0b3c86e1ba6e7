-- Stock rows whose discount group differs from the item's default.
SELECT DISTINCT il.inv_mast_uid, il.location_id, il.sales_discount_group, i.default_sales_discount_group
FROM inv_loc AS il JOIN inv_mast AS i ON i.inv_mast_uid = il.inv_mast_uid
WHERE il.sales_discount_group <> i.default_sales_discount_group
