-- builds on: ageing_spool
SELECT
    CASE grouping(tm_name, agent_district, current_agent_id)
        WHEN 0 THEN 'agent' WHEN 1 THEN 'district' WHEN 3 THEN 'manager' ELSE 'total'
    END AS grain,
    tm_name, agent_district, current_agent_id,
    count(*) AS row_count,
    count(DISTINCT contract_number) AS contracts,
    count(DISTINCT contract_number)
        FILTER (final_collection_status = '> 5days Delay Unpaid') AS unpaid_contracts,
    coalesce(sum(total_charged_amount), 0)::DECIMAL(18, 2) AS collected,
    coalesce(sum(total_incentive_collection), 0)::DECIMAL(18, 2) AS incentive
FROM ageing_spool
GROUP BY ROLLUP (tm_name, agent_district, current_agent_id)
HAVING count(*) > 0
