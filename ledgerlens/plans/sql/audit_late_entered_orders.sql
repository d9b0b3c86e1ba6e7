-- Orders entered more than 30 whole days after their order date.
SELECT order_no, customer_id, order_date, date_created,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(date_created AS DATE)) AS INTEGER) AS lag_days
FROM oe_hdr
WHERE order_date IS NOT NULL AND date_created - order_date > INTERVAL 30 DAY
