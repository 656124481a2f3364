WITH months AS (
    SELECT
        contract_number,
        date_diff('month', DATE '2025-03-01', date_trunc('month', report_date)) AS month_no,
        min(days_deficit) AS deficit
    FROM activity_log
    WHERE status IS DISTINCT FROM 'PAIDOFF'
    GROUP BY ALL
),
late AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY contract_number ORDER BY month_no) AS run
    FROM months
    WHERE deficit < -5
),
measured AS (
    SELECT *, count(*) OVER same_run AS run_length, max(month_no) OVER same_run AS run_end
    FROM late
    WINDOW same_run AS (PARTITION BY contract_number, run)
)
SELECT
    contract_number,
    (count(*) FILTER (months.deficit BETWEEN -5 AND -1))::INT AS minor_months,
    count(run)::INT AS late_months,
    count(DISTINCT run)::INT AS runs,
    coalesce(max(run_length), 0)::INT AS longest_run,
    coalesce(max(run_length) FILTER (run_end = 0), 0)::INT AS current_run,
    CASE
        WHEN longest_run >= 3 THEN 'chronic'
        WHEN late_months > 0 THEN 'occasional'
        WHEN minor_months > 0 THEN 'minor'
        ELSE 'clean'
    END AS payer_class
FROM months LEFT JOIN measured USING (contract_number, month_no)
GROUP BY contract_number
