-- Item and location pairs stored more than once with differing values.
WITH versions AS (
    SELECT inv_mast_uid, location_id, count(*) AS n FROM inv_loc
    GROUP BY inv_mast_uid, location_id, product_group_id, sales_discount_group, stockable,
             discontinued, inv_min, inv_max, qty_on_hand, delete_flag
)
SELECT inv_mast_uid, location_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM versions GROUP BY inv_mast_uid, location_id HAVING count(*) >= 2
