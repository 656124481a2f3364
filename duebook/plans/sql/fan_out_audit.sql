-- builds on: ageing_spool, contract_directory, payment_rollup
WITH repeated AS (
    SELECT
        contract_number AS repeated_contract,
        count(*) AS report_rows,
        sum(coalesce(total_incentive_collection, 0))
            - max(coalesce(total_incentive_collection, 0)) AS excess
    FROM ageing_spool
    GROUP BY contract_number
    HAVING count(*) > 1
)
SELECT
    repeated_contract AS contract_number,
    report_rows,
    (SELECT count(*) FROM incentive_base_table WHERE contract_number = repeated_contract)
        AS base_rows,
    (
        SELECT count(*) FROM activity_log
        WHERE contract_number = repeated_contract AND report_date = DATE '2025-03-31'
    ) AS current_snapshots,
    (
        SELECT count(*) FROM activity_log
        WHERE contract_number = repeated_contract AND report_date = DATE '2025-02-28'
    ) AS previous_snapshots,
    (SELECT count(*) FROM contract_directory WHERE contract_number = repeated_contract)
        AS directory_rows,
    (SELECT count(*) FROM payment_rollup WHERE contract_number = repeated_contract)
        AS payment_groups,
    (SELECT count(*) FROM forgiven_contracts WHERE contractnumber = repeated_contract)
        AS forgiven_rows,
    (SELECT count(*) FROM defaulters_check WHERE contract_number = repeated_contract) AS grace_rows,
    excess::DECIMAL(18, 2) AS excess_incentive
FROM repeated
