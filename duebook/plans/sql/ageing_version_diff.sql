-- builds on: grace_outcomes
SELECT
    usual.own_status, usual.final_collection_status,
    staged.own_status AS staged_own_status,
    staged.final_collection_status AS staged_final_status,
    count(*) AS row_count,
    count(DISTINCT usual.contract_number) AS contracts,
    count(*) FILTER (usual.paidperiod_ii IS DISTINCT FROM staged.paidperiod_ii)
        AS period_differences
FROM grace_outcomes AS usual
JOIN grace_outcomes AS staged USING (pair_no)
JOIN activity_log AS snapshot ON snapshot.contract_number = usual.contract_number
WHERE usual.carry_rule = 'usual'
  AND staged.carry_rule = 'strict'
  AND snapshot.report_date = DATE '2025-03-31'
GROUP BY ALL
