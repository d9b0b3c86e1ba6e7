WITH lines AS (
    SELECT DISTINCT ON (l.order_no, l.line_no) l.order_no, l.line_no, h.customer_id, l.inv_mast_uid, i.item_id, l.unit_price
    FROM oe_line AS l JOIN oe_hdr AS h USING (order_no) JOIN inv_mast AS i USING (inv_mast_uid)
    WHERE i.delete_flag <> 'Y' AND h.delete_flag <> 'Y' AND l.delete_flag <> 'Y'
      AND h.cancel_flag <> 'Y' AND l.cancel_flag <> 'Y' AND l.disposition <> 'C' AND l.unit_price > 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY inv_mast_uid ORDER BY unit_price) AS place, count(*) OVER (PARTITION BY inv_mast_uid) AS n
    FROM lines
),
usual AS (
    SELECT inv_mast_uid, CAST(sum(CAST(unit_price AS DECIMAL(28, 5))) / count(*) AS DECIMAL(20, 5)) AS usual_price
    FROM placed WHERE n >= 10 AND place IN ((n + 1) // 2, n // 2 + 1) GROUP BY inv_mast_uid
)
SELECT order_no, line_no, customer_id, inv_mast_uid, item_id, unit_price, usual_price
FROM lines JOIN usual USING (inv_mast_uid)
WHERE unit_price >= 10 * usual_price OR 10 * unit_price <= usual_price
