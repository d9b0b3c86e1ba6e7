WITH baskets AS (
    SELECT DISTINCT l.order_no, l.inv_mast_uid
    FROM oe_line AS l JOIN oe_hdr AS h USING (order_no) JOIN inv_mast AS i USING (inv_mast_uid)
    WHERE i.delete_flag <> 'Y' AND h.delete_flag <> 'Y' AND l.delete_flag <> 'Y'
      AND h.cancel_flag <> 'Y' AND l.cancel_flag <> 'Y' AND l.disposition <> 'C'
),
sizes AS (SELECT inv_mast_uid, count(*) AS orders FROM baskets GROUP BY inv_mast_uid),
pairs AS (
    SELECT a.inv_mast_uid, b.inv_mast_uid AS other_uid, count(*) AS orders_together
    FROM baskets AS a JOIN baskets AS b ON a.order_no = b.order_no AND a.inv_mast_uid <> b.inv_mast_uid
    GROUP BY a.inv_mast_uid, b.inv_mast_uid HAVING count(*) >= 5
),
ranked AS (
    SELECT p.*, p.orders_together * (SELECT count(DISTINCT order_no) FROM baskets) / (s.orders * o.orders) AS lift,
           row_number() OVER (PARTITION BY p.inv_mast_uid ORDER BY p.orders_together / o.orders DESC, p.other_uid) AS rank
    FROM pairs AS p
    JOIN sizes AS s ON s.inv_mast_uid = p.inv_mast_uid
    JOIN sizes AS o ON o.inv_mast_uid = p.other_uid
    JOIN inv_mast AS i ON i.inv_mast_uid = p.other_uid
    WHERE i.discontinued_date IS NULL OR i.discontinued_date > TIMESTAMP '2027-01-01'
)
SELECT inv_mast_uid, rank, other_uid, orders_together, lift FROM ranked WHERE rank <= 5
