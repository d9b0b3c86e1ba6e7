-- Clean payments: rows with a bank, exact repeats collapsed.
SELECT DISTINCT check_no, vendor_id, company_no, bank_no, check_date, check_amount, cleared_bank, void,
       currency_id, transmission_method
FROM payments WHERE bank_no IS NOT NULL
