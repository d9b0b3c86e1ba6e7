-- The item table as loaded, all rows as stored.
SELECT inv_mast_uid, item_id, item_desc, delete_flag, discontinued_date FROM inv_mast
