-- builds on: grace_outcomes
SELECT
    contract_number, monthly_collection_status, exp_payment_date,
    final_collection_interval, report_reference_date
FROM grace_outcomes
WHERE carry_rule = 'usual'
