-- builds on: grace_outcomes
SELECT
    contract_number, monthly_collection_status, final_collection_interval, final_collection_status
FROM grace_outcomes
WHERE carry_rule = 'usual'
