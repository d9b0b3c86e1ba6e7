-- Every stored value of every status flag column with its row count.
SELECT 'inv_mast' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM inv_mast GROUP BY delete_flag
UNION ALL
SELECT 'inv_mast' AS table_name, 'serialized' AS column_name, serialized AS value, count(*) AS rows FROM inv_mast GROUP BY serialized
UNION ALL
SELECT 'inv_mast' AS table_name, 'product_type' AS column_name, product_type AS value, count(*) AS rows FROM inv_mast GROUP BY product_type
UNION ALL
SELECT 'inv_loc' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM inv_loc GROUP BY delete_flag
UNION ALL
SELECT 'inv_loc' AS table_name, 'stockable' AS column_name, stockable AS value, count(*) AS rows FROM inv_loc GROUP BY stockable
UNION ALL
SELECT 'inv_loc' AS table_name, 'discontinued' AS column_name, discontinued AS value, count(*) AS rows FROM inv_loc GROUP BY discontinued
UNION ALL
SELECT 'inventory_supplier' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM inventory_supplier GROUP BY delete_flag
UNION ALL
SELECT 'inventory_supplier_x_loc' AS table_name, 'primary_supplier' AS column_name, primary_supplier AS value, count(*) AS rows FROM inventory_supplier_x_loc GROUP BY primary_supplier
UNION ALL
SELECT 'inv_sub' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM inv_sub GROUP BY delete_flag
UNION ALL
SELECT 'oe_hdr' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM oe_hdr GROUP BY delete_flag
UNION ALL
SELECT 'oe_hdr' AS table_name, 'projected_order' AS column_name, projected_order AS value, count(*) AS rows FROM oe_hdr GROUP BY projected_order
UNION ALL
SELECT 'oe_hdr' AS table_name, 'cancel_flag' AS column_name, cancel_flag AS value, count(*) AS rows FROM oe_hdr GROUP BY cancel_flag
UNION ALL
SELECT 'oe_line' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM oe_line GROUP BY delete_flag
UNION ALL
SELECT 'oe_line' AS table_name, 'cancel_flag' AS column_name, cancel_flag AS value, count(*) AS rows FROM oe_line GROUP BY cancel_flag
UNION ALL
SELECT 'oe_line' AS table_name, 'disposition' AS column_name, disposition AS value, count(*) AS rows FROM oe_line GROUP BY disposition
UNION ALL
SELECT 'contacts' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM contacts GROUP BY delete_flag
UNION ALL
SELECT 'address' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM address GROUP BY delete_flag
UNION ALL
SELECT 'vendor' AS table_name, 'delete_flag' AS column_name, delete_flag AS value, count(*) AS rows FROM vendor GROUP BY delete_flag
UNION ALL
SELECT 'vendor' AS table_name, 'class_1id' AS column_name, class_1id AS value, count(*) AS rows FROM vendor GROUP BY class_1id
UNION ALL
SELECT 'payments' AS table_name, 'cleared_bank' AS column_name, cleared_bank AS value, count(*) AS rows FROM payments GROUP BY cleared_bank
UNION ALL
SELECT 'payments' AS table_name, 'void' AS column_name, void AS value, count(*) AS rows FROM payments GROUP BY void
