-- One agent and one state per contract; the smallest value wins where entries disagree.
SELECT
    contract_number,
    min(current_agent_id) AS current_agent_id,
    min(customer_state) AS customer_state
FROM contract_base
GROUP BY contract_number
