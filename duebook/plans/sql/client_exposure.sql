-- builds on: monthly_arrears
WITH clients AS (
    SELECT contract_number, report_date, min(client_number) AS client_number
    FROM activity_log
    WHERE report_date = DATE '2025-03-31' AND client_number IS NOT NULL
    GROUP BY contract_number, report_date
)
SELECT
    client_number,
    count(*) AS contracts,
    coalesce(sum(outstanding), 0)::DECIMAL(18, 2) AS outstanding,
    max(days_overdue) AS worst_days_overdue,
    count(*) FILTER (bucket = 'lost' OR days_overdue > 5) AS bad_contracts,
    bad_contracts > 0 AND count(*) FILTER (bucket = 'current') > 0 AS selective_default
FROM monthly_arrears JOIN clients USING (contract_number, report_date)
WHERE bucket <> 'paid_off'
GROUP BY client_number
