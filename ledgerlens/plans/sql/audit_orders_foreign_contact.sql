-- Orders whose contact is missing or belongs to another customer.
SELECT h.order_no, h.customer_id, h.contact_id,
       CASE WHEN c.id IS NULL THEN 'missing' ELSE 'foreign' END AS issue,
       c.address_id AS contact_owner
FROM oe_hdr AS h LEFT JOIN contacts AS c ON c.id = h.contact_id
WHERE h.contact_id IS NOT NULL
  AND (c.id IS NULL OR c.address_id IS NULL OR c.address_id <> h.customer_id)
