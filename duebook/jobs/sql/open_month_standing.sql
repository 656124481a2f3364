-- builds on: payment_file_ingest, instalment_schedule, monthly_arrears
WITH offered AS (
    SELECT * EXCLUDE (line_id, reject_reason) FROM payment_file_ingest WHERE reject_reason IS NULL
),
cash AS (
    SELECT
        contract_number,
        sum(amount) FILTER (report_date < DATE '2025-04-01') AS earlier,
        sum(amount) FILTER (last_day(report_date) = DATE '2025-04-30') AS in_april
    FROM (FROM daily_transactions UNION ALL (FROM offered EXCEPT ALL FROM daily_transactions))
    WHERE payment_classification IN ('Repayment', 'Check')
    GROUP BY contract_number
),
accounts AS (
    SELECT contract_number, max(paidperiod) AS paid
    FROM activity_log JOIN monthly_arrears USING (contract_number, report_date)
    WHERE report_date = DATE '2025-03-31' AND bucket NOT IN ('paid_off', 'lost')
    GROUP BY contract_number
    HAVING paid IS NOT NULL
),
dues AS (
    SELECT
        contract_number, paid, amount_due,
        sum(if(instalment_no > paid AND due_date <= DATE '2025-03-31', amount_due, 0)) AS behind,
        sum(if(instalment_no > paid AND last_day(due_date) = DATE '2025-04-30', amount_due, 0))
            AS falling_due
    FROM instalment_schedule JOIN accounts USING (contract_number)
    GROUP BY ALL
)
SELECT
    contract_number,
    behind::DECIMAL(18, 2) AS opening_arrears,
    falling_due::DECIMAL(18, 2) AS month_due,
    least(greatest(coalesce(earlier, 0) - (paid - 1) * amount_due, 0), amount_due)::DECIMAL(18, 2)
        AS carried,
    coalesce(in_april, 0)::DECIMAL(18, 2) AS collected,
    greatest(behind + falling_due - carried - collected, 0)::DECIMAL(18, 2) AS still_owed,
    if(
        behind = 0,
        if(still_owed = 0, 'up_to_date', 'slipping'),
        if(still_owed = 0, 'cured', 'in_arrears')
    ) AS standing
FROM dues LEFT JOIN cash USING (contract_number)
