-- Undeleted substitute links whose target is missing.
SELECT b.inv_mast_uid, i.item_id, b.sub_inv_mast_uid, b.sub_desc
FROM inv_sub AS b LEFT JOIN inv_mast AS i ON i.inv_mast_uid = b.inv_mast_uid
WHERE b.delete_flag <> 'Y'
  AND NOT EXISTS (SELECT 1 FROM inv_mast AS t WHERE t.inv_mast_uid = b.sub_inv_mast_uid)
