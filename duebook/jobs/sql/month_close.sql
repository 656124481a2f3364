-- builds on: ageing_spool
SELECT
    final_collection_status, own_status,
    DATE '2025-03-31' AS report_date,
    DATE '2025-02-28' AS previous_report_date,
    DATE '2025-04-05' AS grace_end,
    count(*) AS row_count,
    count(DISTINCT contract_number) AS contracts,
    coalesce(sum(total_charged_amount), 0)::DECIMAL(18, 2) AS collected,
    coalesce(sum(total_incentive_collection), 0)::DECIMAL(18, 2) AS incentive
FROM ageing_spool
GROUP BY final_collection_status, own_status
