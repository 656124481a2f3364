-- builds on: assessed_months
SELECT DISTINCT
    contract_number, monthly_payment, payment_count, total_charged_amount,
    total_incentive_collection
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
