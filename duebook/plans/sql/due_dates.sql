-- builds on: assessed_months
SELECT DISTINCT
    contract_number, forgiven, exp_payment_date, next_exp_payment_date,
    payment_date, next_payment_date
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
