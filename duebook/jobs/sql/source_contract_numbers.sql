-- The contract number of every row of the five sources.
SELECT 'activity_log' AS table_name, report_date, contract_number FROM activity_log
UNION ALL
SELECT 'daily_transactions', report_date, contract_number FROM daily_transactions
UNION ALL
SELECT 'contract_base', NULL, contract_number FROM contract_base
UNION ALL
SELECT 'forgiven_contracts', NULL, contractnumber FROM forgiven_contracts
UNION ALL
SELECT 'defaulters_check', NULL, contract_number FROM defaulters_check
