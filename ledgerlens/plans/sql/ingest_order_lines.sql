-- Clean order lines: usable rows with exact repeats collapsed.
SELECT DISTINCT order_no, line_no, inv_mast_uid, qty_ordered, unit_price, disposition, cancel_flag, delete_flag
FROM oe_line WHERE inv_mast_uid IS NOT NULL AND qty_ordered IS NOT NULL
