WITH RECURSIVE items AS (
    SELECT inv_mast_uid, item_id, upper(trim(item_id)) AS name FROM inv_mast WHERE delete_flag <> 'Y'
),
parts AS (
    SELECT DISTINCT s.supplier_id, upper(trim(s.supplier_part_no)) AS part, s.inv_mast_uid
    FROM inventory_supplier AS s JOIN items USING (inv_mast_uid)
    WHERE s.delete_flag <> 'Y' AND trim(s.supplier_part_no) <> ''
),
pairs AS (
    SELECT a.inv_mast_uid AS one, b.inv_mast_uid AS other FROM items AS a JOIN items AS b USING (name)
    WHERE a.inv_mast_uid <> b.inv_mast_uid
    UNION
    SELECT a.inv_mast_uid, b.inv_mast_uid FROM parts AS a JOIN parts AS b USING (supplier_id, part)
    WHERE a.inv_mast_uid <> b.inv_mast_uid
),
reached AS (
    SELECT DISTINCT one AS uid, one AS member FROM pairs
    UNION
    SELECT r.uid, p.other FROM reached AS r JOIN pairs AS p ON p.one = r.member
),
members AS (
    SELECT r.uid AS inv_mast_uid, min(r.member) AS component,
           (SELECT count(*) FROM (SELECT DISTINCT order_no, line_no FROM oe_line WHERE inv_mast_uid = r.uid)) AS order_lines,
           (SELECT count(DISTINCT location_id) FROM inv_loc
            WHERE inv_mast_uid = r.uid AND delete_flag <> 'Y' AND qty_on_hand > 0) AS stocked_locations
    FROM reached AS r GROUP BY r.uid
)
SELECT inv_mast_uid, item_id,
       first_value(inv_mast_uid) OVER (PARTITION BY component ORDER BY order_lines DESC, inv_mast_uid) AS keep_uid,
       order_lines, stocked_locations
FROM members JOIN items USING (inv_mast_uid)
