-- builds on: repayments
SELECT
    contract_number,
    count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    count(DISTINCT report_date) AS months,
    last_report_date,
    min(payment_day) AS first_payment_date,
    max(payment_day) AS last_payment_date,
    max(payment_day) FILTER (report_date < last_report_date) AS previous_payment_date
FROM (
    SELECT *, max(report_date) OVER (PARTITION BY contract_number) AS last_report_date
    FROM repayments
)
WHERE contract_number IS NOT NULL
GROUP BY contract_number, last_report_date
