-- builds on: repayments, monthly_arrears
SELECT
    last_day(paid.payment_day) AS payment_month,
    coalesce(account.bucket, 'no_snapshot') AS bucket,
    count(*) AS payments,
    count(DISTINCT paid.contract_number) AS contracts,
    coalesce(sum(paid.amount), 0)::DECIMAL(18, 2) AS amount
FROM repayments AS paid
ASOF LEFT JOIN monthly_arrears AS account
    ON account.contract_number = paid.contract_number AND account.report_date < paid.payment_day
WHERE paid.contract_number IS NOT NULL AND paid.payment_day IS NOT NULL
GROUP BY ALL
