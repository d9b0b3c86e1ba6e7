-- Item ids that coincide once outer spaces and case are ignored.
SELECT upper(trim(item_id)) AS norm_item_id, count(*) AS items, count(DISTINCT item_id) AS variants
FROM inv_mast GROUP BY 1 HAVING count(*) >= 2
