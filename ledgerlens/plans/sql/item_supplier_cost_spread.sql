-- Items with two or more undeleted, costed supplier links: cost range and the cheapest link.
WITH links AS (
    SELECT inventory_supplier_uid, inv_mast_uid, supplier_id, cost,
           row_number() OVER (PARTITION BY inv_mast_uid ORDER BY cost, inventory_supplier_uid) AS pick
    FROM inventory_supplier
    WHERE delete_flag <> 'Y' AND cost IS NOT NULL
), per_item AS (
    SELECT inv_mast_uid, count(*) AS links, count(DISTINCT supplier_id) AS suppliers,
           min(cost) AS min_cost, max(cost) AS max_cost,
           max(CASE WHEN pick = 1 THEN inventory_supplier_uid END) AS cheapest_link,
           max(CASE WHEN pick = 1 THEN supplier_id END) AS cheapest_supplier
    FROM links
    GROUP BY inv_mast_uid
    HAVING count(*) >= 2
)
SELECT p.inv_mast_uid, im.item_id, p.links, p.suppliers, p.min_cost, p.max_cost,
       p.max_cost - p.min_cost AS spread, p.cheapest_link, p.cheapest_supplier
FROM per_item AS p
JOIN inv_mast AS im ON im.inv_mast_uid = p.inv_mast_uid
WHERE im.delete_flag <> 'Y'
