-- Every order line of one item with its status flags, for spot checks.
SELECT h.order_no, h.customer_id, h.date_created, h.delete_flag AS hdr_delete_flag,
       h.cancel_flag AS hdr_cancel_flag, l.cancel_flag AS line_cancel_flag,
       l.delete_flag AS line_delete_flag, l.disposition
FROM oe_hdr AS h
JOIN oe_line AS l ON h.order_no = l.order_no
JOIN inv_mast AS i ON i.inv_mast_uid = l.inv_mast_uid
WHERE upper(rtrim(i.item_id)) = upper(rtrim('ACMX HOTFLOW-100'))
