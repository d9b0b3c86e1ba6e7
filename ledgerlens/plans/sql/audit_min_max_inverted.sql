-- Stock rows whose minimum exceeds their maximum.
SELECT inv_mast_uid, location_id, inv_min, inv_max, delete_flag FROM inv_loc WHERE inv_min > inv_max
