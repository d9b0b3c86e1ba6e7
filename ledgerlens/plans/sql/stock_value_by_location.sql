-- On-hand quantity and its value at primary-supplier cost, per location.
WITH primary_links AS (
    SELECT s.inv_mast_uid, x.location_id, s.cost,
           row_number() OVER (PARTITION BY s.inv_mast_uid, x.location_id
                              ORDER BY s.inventory_supplier_uid) AS pick
    FROM inventory_supplier AS s
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    WHERE s.delete_flag <> 'Y' AND x.primary_supplier = 'Y'
)
SELECT il.location_id, count(*) AS stock_rows, CAST(sum(il.qty_on_hand) AS DECIMAL(29,4)) AS on_hand,
       count(il.qty_on_hand * p.cost) AS valued_rows,
       CAST(sum(il.qty_on_hand * p.cost) AS DECIMAL(38,8)) AS value
FROM inv_loc AS il
LEFT JOIN primary_links AS p
  ON p.inv_mast_uid = il.inv_mast_uid AND p.location_id = il.location_id AND p.pick = 1
WHERE il.delete_flag <> 'Y'
GROUP BY il.location_id
