-- Per location over primary sourcing rows: distinct items and suppliers, and the supplier
-- primary for the most items there (lowest id on ties) with its item count and share.
WITH sourced AS (
    SELECT DISTINCT x.location_id, s.supplier_id, s.inv_mast_uid
    FROM inv_mast AS im
    JOIN inventory_supplier AS s ON s.inv_mast_uid = im.inv_mast_uid
    JOIN inventory_supplier_x_loc AS x ON x.inventory_supplier_uid = s.inventory_supplier_uid
    JOIN inv_loc AS il ON il.inv_mast_uid = s.inv_mast_uid AND il.location_id = x.location_id
    WHERE im.delete_flag <> 'Y' AND s.delete_flag <> 'Y' AND x.primary_supplier = 'Y'
      AND il.delete_flag <> 'Y'
), per_supplier AS (
    SELECT location_id, supplier_id, count(*) AS items,
           row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, supplier_id) AS pick
    FROM sourced
    GROUP BY location_id, supplier_id
), per_location AS (
    SELECT location_id, count(DISTINCT inv_mast_uid) AS items, count(DISTINCT supplier_id) AS suppliers
    FROM sourced
    GROUP BY location_id
)
SELECT l.location_id, l.items, l.suppliers, p.supplier_id AS top_supplier_id, p.items AS top_supplier_items,
       p.items / l.items AS top_supplier_share
FROM per_location AS l
JOIN per_supplier AS p ON p.location_id = l.location_id AND p.pick = 1
