-- builds on: contract_month_history
SELECT * EXCLUDE (report_date)
FROM contract_month_history
WHERE report_date = DATE '2025-03-31'
