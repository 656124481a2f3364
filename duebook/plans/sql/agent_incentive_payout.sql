-- builds on: incentive_base_table
WITH claims AS (
    SELECT DISTINCT
        contract_number, current_agent_id, coalesce(total_incentive_collection, 0) AS incentive
    FROM incentive_base_table
),
highest_claims AS (
    SELECT *, count(*) OVER (PARTITION BY contract_number) = 1 AS agreed
    FROM claims
    QUALIFY incentive = max(incentive) OVER (PARTITION BY contract_number, current_agent_id)
)
SELECT
    current_agent_id,
    count(*) FILTER (agreed) AS payable_contracts,
    coalesce(sum(incentive) FILTER (agreed), 0)::DECIMAL(18, 2) AS payable,
    count(*) FILTER (NOT agreed) AS held_contracts,
    coalesce(sum(incentive) FILTER (NOT agreed), 0)::DECIMAL(18, 2) AS held
FROM highest_claims
GROUP BY current_agent_id
