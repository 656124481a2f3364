-- builds on: assessed_months
SELECT DISTINCT contract_number, curr_month_collection, prev_collection_curr_month, overdue_payment
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
