WITH lines AS (SELECT DISTINCT ON (order_no, line_no) * FROM oe_line)
SELECT l.order_no, l.line_no,
       coalesce(i.inv_mast_uid, -1) AS inv_mast_uid, coalesce(a.id, -1) AS customer_id, coalesce(c.id, -1) AS contact_id,
       CAST(h.date_created AS DATE) AS entered, l.qty_ordered, l.unit_price,
       CAST(CAST(l.qty_ordered AS DECIMAL(19, 4)) * CAST(l.unit_price AS DECIMAL(19, 4)) AS DECIMAL(38, 8)) AS value,
       coalesce(i.delete_flag <> 'Y' AND h.delete_flag <> 'Y' AND l.delete_flag <> 'Y'
                AND h.cancel_flag <> 'Y' AND l.cancel_flag <> 'Y' AND l.disposition <> 'C', FALSE) AS live
FROM lines AS l
LEFT JOIN oe_hdr AS h USING (order_no)
LEFT JOIN inv_mast AS i ON i.inv_mast_uid = l.inv_mast_uid
LEFT JOIN address AS a ON a.id = h.customer_id
LEFT JOIN contacts AS c ON c.id = h.contact_id
