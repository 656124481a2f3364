-- builds on: assessed_months
SELECT DISTINCT contract_number, rule_no, current_payment_status
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
