-- builds on: ageing_spool
WITH debts AS (
    SELECT
        current_agent_id, contract_number,
        max(owed_period * monthly_payment)::DECIMAL(18, 2) AS owed_amount,
        max(final_collection_interval) AS days_late
    FROM ageing_spool
    WHERE final_collection_status = '> 5days Delay Unpaid'
      AND own_status = 'LTO'
      AND owed_period * monthly_payment > 0
    GROUP BY current_agent_id, contract_number
)
SELECT
    current_agent_id, contract_number,
    (row_number() OVER (
        PARTITION BY current_agent_id ORDER BY owed_amount DESC, contract_number
    ))::INT AS priority,
    owed_amount, days_late
FROM debts
QUALIFY priority <= 20
