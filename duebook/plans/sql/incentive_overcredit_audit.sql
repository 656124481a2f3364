-- builds on: incentive_base_table
SELECT DISTINCT
    contract_number, current_agent_id, total_incentive_collection,
    (coalesce(total_charged_amount, 0) + coalesce(prev_collection_curr_month, 0))::DECIMAL(18, 2)
        AS backed_amount,
    (total_incentive_collection - backed_amount)::DECIMAL(18, 2) AS overcredit,
    coalesce(payment_count = 1, false) AS single_payment
FROM incentive_base_table
WHERE overcredit > 0
