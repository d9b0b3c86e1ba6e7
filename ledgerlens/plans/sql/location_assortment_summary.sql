-- Stock rows, distinct items and flagged rows per location.
SELECT location_id, count(*) AS stock_rows, count(DISTINCT inv_mast_uid) AS items,
       count(CASE WHEN stockable = 'Y' THEN 1 END) AS stockable,
       count(CASE WHEN delete_flag = 'Y' THEN 1 END) AS deleted,
       count(CASE WHEN discontinued = 'Y' THEN 1 END) AS discontinued
FROM inv_loc GROUP BY location_id
