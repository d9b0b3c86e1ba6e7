-- Item uids referenced somewhere but missing from the item master.
WITH refs AS (
    SELECT 'oe_line' AS source, inv_mast_uid FROM oe_line
    UNION ALL SELECT 'inv_loc', inv_mast_uid FROM inv_loc
    UNION ALL SELECT 'inventory_supplier', inv_mast_uid FROM inventory_supplier
    UNION ALL SELECT 'inv_sub', inv_mast_uid FROM inv_sub
    UNION ALL SELECT 'inv_sub.sub', sub_inv_mast_uid FROM inv_sub
)
SELECT source, inv_mast_uid, count(*) AS refs
FROM refs AS r
WHERE inv_mast_uid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inv_mast AS i WHERE i.inv_mast_uid = r.inv_mast_uid)
GROUP BY source, inv_mast_uid
