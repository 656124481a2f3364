-- builds on: open_accounts, repayments
WITH months AS (
    SELECT contract_number, days_overdue, count(payment_classification) AS payments
    FROM open_accounts LEFT JOIN repayments USING (contract_number, report_date)
    GROUP BY contract_number, report_date, days_overdue
)
SELECT
    contract_number,
    count(*) FILTER (days_overdue > 5) / count(*) AS late_share,
    count(*) FILTER (days_overdue BETWEEN 1 AND 5) / count(*) AS minor_share,
    count(*) FILTER (payments >= 1) / count(*) AS paying_share,
    count(*) FILTER (payments >= 2) / count(*) AS split_share
FROM months
GROUP BY contract_number
HAVING count(*) >= 3
