-- Payments stored more than once.
SELECT check_no, vendor_id, company_no, bank_no, check_date, check_amount, cleared_bank, void,
       currency_id, transmission_method, count(*) AS copies
FROM payments
GROUP BY check_no, vendor_id, company_no, bank_no, check_date, check_amount, cleared_bank, void,
         currency_id, transmission_method
HAVING count(*) >= 2
