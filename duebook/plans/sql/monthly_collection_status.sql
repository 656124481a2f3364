-- builds on: assessed_months
SELECT DISTINCT
    contract_number, current_payment_status, collection_interval, monthly_collection_status
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
