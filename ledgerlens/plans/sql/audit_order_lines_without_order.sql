-- Order numbers on lines without a header.
SELECT l.order_no, count(*) AS lines, count(DISTINCT l.inv_mast_uid) AS items
FROM oe_line AS l
WHERE NOT EXISTS (SELECT 1 FROM oe_hdr AS h WHERE h.order_no = l.order_no)
GROUP BY l.order_no
