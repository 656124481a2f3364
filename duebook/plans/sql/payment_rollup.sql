-- builds on: eligible_payments
SELECT
    contract_number, created_date,
    (max(payment_date) FILTER (report_date <= DATE '2025-02-28'))::DATE AS previous_payment_date,
    (max(payment_date) FILTER (report_date <= DATE '2025-03-31'))::DATE AS last_payment_date,
    (min(payment_date) FILTER (report_date = DATE '2025-03-31'))::DATE AS min_payment_date,
    (sum(amount) FILTER (report_date = DATE '2025-03-31'))::DECIMAL(18, 2) AS total_charged_amount,
    count(*) FILTER (report_date = DATE '2025-03-31') AS payment_count
FROM eligible_payments
GROUP BY contract_number, created_date
