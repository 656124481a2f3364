-- builds on: receipts
SELECT
    contract_number, payment_day,
    sum(amount) AS day_total,
    sum(sum(amount)) OVER (PARTITION BY contract_number ORDER BY payment_day) AS running_total
FROM receipts
GROUP BY contract_number, payment_day
