-- Supplier links whose part number is NULL, empty, blank or padded.
SELECT * FROM (
    SELECT inventory_supplier_uid, inv_mast_uid, supplier_id, supplier_part_no,
           CASE WHEN supplier_part_no IS NULL THEN 'null'
                WHEN trim(supplier_part_no) = '' THEN 'empty'
                WHEN trim(supplier_part_no) <> supplier_part_no THEN 'padded' END AS issue
    FROM inventory_supplier
) WHERE issue IS NOT NULL
