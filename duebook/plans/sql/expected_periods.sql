-- builds on: assessed_months
SELECT DISTINCT
    contract_number, ltoperiod, paidperiod, expected_paidperiod, prev_exp_pp,
    advanced_status, owed_period, payment_status
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
