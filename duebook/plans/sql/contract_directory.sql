SELECT DISTINCT
    contract_number, current_tm AS tm_name, current_agent_id,
    first_name || ' ' || last_name AS customer_name,
    customer_state, customer_district, agent_district
FROM contract_base
WHERE tenure <> 'Outright plan' AND created_date <= DATE '2025-03-31'
