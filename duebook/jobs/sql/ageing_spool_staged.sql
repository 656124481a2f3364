-- builds on: grace_outcomes
SELECT outcome.* EXCLUDE (pair_no, carry_rule, own_status), snapshot.status, outcome.own_status
FROM grace_outcomes AS outcome JOIN activity_log AS snapshot USING (contract_number)
WHERE outcome.carry_rule = 'strict' AND snapshot.report_date = DATE '2025-03-31'
