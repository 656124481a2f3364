-- builds on: ageing_spool
WITH scores AS (
    SELECT
        tm_name, current_agent_id,
        count(DISTINCT contract_number) AS contracts,
        contracts - count(DISTINCT contract_number)
            FILTER (final_collection_status <> 'Ontime') AS ontime_contracts,
        ontime_contracts / contracts AS ontime_rate
    FROM ageing_spool
    WHERE current_agent_id IS NOT NULL
    GROUP BY tm_name, current_agent_id
)
SELECT
    *,
    (rank() OVER (PARTITION BY tm_name ORDER BY ontime_rate DESC))::INT AS territory_rank,
    (rank() OVER (ORDER BY ontime_rate DESC))::INT AS overall_rank
FROM scores
