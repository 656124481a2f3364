-- builds on: open_accounts, instalment_schedule
WITH progress AS (
    SELECT contract_number, report_date, max(paidperiod) AS paid
    FROM activity_log
    WHERE report_date = DATE '2025-03-31'
    GROUP BY contract_number, report_date
)
SELECT
    if(due_date <= report_date, report_date, last_day(due_date)) AS due_month,
    bucket,
    count(*) AS instalments,
    count(DISTINCT contract_number) AS contracts,
    sum(amount_due)::DECIMAL(18, 2) AS amount_due
FROM open_accounts
JOIN progress USING (contract_number, report_date)
JOIN instalment_schedule USING (contract_number)
WHERE instalment_no > paid
GROUP BY due_month, bucket
