-- builds on: incentive_base_table
SELECT
    current_agent_id,
    count(*) AS row_count,
    count(DISTINCT contract_number) AS contracts,
    coalesce(sum(total_charged_amount), 0)::DECIMAL(18, 2) AS collected,
    coalesce(sum(curr_month_collection), 0)::DECIMAL(18, 2) AS current_amount,
    coalesce(sum(prev_collection_curr_month), 0)::DECIMAL(18, 2) AS prepaid_amount,
    coalesce(sum(overdue_payment), 0)::DECIMAL(18, 2) AS overdue_amount,
    coalesce(sum(current_for_advance), 0)::DECIMAL(18, 2) AS advance_amount,
    coalesce(sum(total_incentive_collection), 0)::DECIMAL(18, 2) AS incentive,
    count(*) - count(total_incentive_collection) AS unvalued_rows
FROM incentive_base_table
GROUP BY current_agent_id
