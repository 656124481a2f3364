-- builds on: monthly_arrears
WITH taken AS (
    SELECT contract_number, repossessed_date, min(nullif(system_id, '')) AS system_id
    FROM repossessions
    WHERE contract_number IS NOT NULL AND repossessed_date IS NOT NULL
    GROUP BY contract_number, repossessed_date
    QUALIFY repossessed_date = max(repossessed_date) OVER (PARTITION BY contract_number)
),
followed AS (
    SELECT
        *,
        (
            SELECT outstanding FROM monthly_arrears AS m
            WHERE m.contract_number = t.contract_number AND m.report_date < t.repossessed_date
            ORDER BY m.report_date DESC LIMIT 1
        ) AS balance,
        (
            SELECT min(a.contract_number) FROM activity_log AS a
            WHERE a.contract_number = t.contract_number
                AND a.report_date > t.repossessed_date AND a.new_active_status = 'Active'
        ) AS same_lease,
        (
            SELECT a.contract_number FROM activity_log AS a
            WHERE a.system_id = t.system_id AND a.created_date >= t.repossessed_date
                AND a.report_date > t.repossessed_date AND a.new_active_status = 'Active'
            ORDER BY a.report_date, a.contract_number LIMIT 1
        ) AS new_lease
    FROM taken AS t
)
SELECT
    contract_number, repossessed_date, system_id, balance,
    if(same_lease IS NOT NULL, 'returned', if(new_lease IS NULL, 'idle', 're_leased')) AS outcome,
    coalesce(same_lease, new_lease) AS next_contract,
    (
        SELECT coalesce(sum(amount), 0) FROM daily_transactions AS p
        WHERE p.contract_number = coalesce(f.same_lease, f.new_lease)
            AND p.payment_date >= f.repossessed_date
            AND p.payment_classification IN ('Repayment', 'Check', 'Initial Payment')
    )::DECIMAL(18, 2) AS recovered
FROM followed AS f
