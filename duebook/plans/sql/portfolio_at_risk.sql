-- builds on: open_accounts, registered_contracts
SELECT
    report_date, customer_state,
    count(*) AS contracts,
    coalesce(sum(outstanding), 0)::DECIMAL(18, 2) AS outstanding,
    coalesce(sum(outstanding) FILTER (days_overdue > 5), 0)::DECIMAL(18, 2) AS overdue_5,
    coalesce(sum(outstanding) FILTER (days_overdue > 30), 0)::DECIMAL(18, 2) AS overdue_30,
    coalesce(sum(outstanding) FILTER (days_overdue > 90), 0)::DECIMAL(18, 2) AS overdue_90,
    overdue_30::DOUBLE / nullif(sum(outstanding), 0)::DOUBLE AS par_30
FROM open_accounts LEFT JOIN registered_contracts USING (contract_number)
GROUP BY report_date, customer_state
