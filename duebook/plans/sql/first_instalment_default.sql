-- builds on: instalment_settlement, registered_contracts
WITH agents AS (
    SELECT
        current_agent_id,
        count(*) AS contracts,
        count(*) FILTER (settled_date IS NULL OR days_late > 30) AS defaulted
    FROM instalment_settlement LEFT JOIN registered_contracts USING (contract_number)
    WHERE instalment_no = 2 AND due_date <= DATE '2025-03-01'
    GROUP BY current_agent_id
)
SELECT
    *,
    defaulted / contracts AS default_rate,
    default_rate / nullif(sum(defaulted) OVER () / sum(contracts) OVER (), 0) AS relative_rate
FROM agents
