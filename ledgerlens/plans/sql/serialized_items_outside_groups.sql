-- Serialized items with any listed prefix, per location outside the listed groups.
SELECT DISTINCT il.location_id, i.item_id, i.item_desc, i.serialized, il.product_group_id
FROM inv_mast AS i
JOIN inv_loc AS il ON il.inv_mast_uid = i.inv_mast_uid
WHERE i.delete_flag <> 'Y' AND i.serialized = 'Y'
  AND (starts_with(upper(i.item_id), 'ACMX') OR starts_with(upper(i.item_id), 'KORV'))
  AND il.product_group_id NOT IN ('0000', '311', 'NEW', '9999')
ORDER BY 1, 2, 3, 4, 5
