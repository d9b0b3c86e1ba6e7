-- Contacts whose owner address is NULL or unknown.
SELECT id, address_id, first_name, last_name FROM contacts AS c
WHERE NOT EXISTS (SELECT 1 FROM address AS a WHERE a.id = c.address_id)
