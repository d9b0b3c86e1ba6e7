-- Order lines stored more than once.
SELECT order_no, line_no, count(*) AS copies
FROM oe_line
GROUP BY order_no, line_no, inv_mast_uid, qty_ordered, unit_price, disposition, cancel_flag, delete_flag
HAVING count(*) >= 2
