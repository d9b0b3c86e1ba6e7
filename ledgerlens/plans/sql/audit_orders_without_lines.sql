-- Order headers without any line.
SELECT order_no, customer_id, order_date, date_created, cancel_flag, delete_flag
FROM oe_hdr AS h
WHERE NOT EXISTS (SELECT 1 FROM oe_line AS l WHERE l.order_no = h.order_no)
