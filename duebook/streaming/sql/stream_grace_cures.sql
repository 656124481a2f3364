-- builds on: receipts
WITH debts AS (
    SELECT
        contract_number,
        max(
            (least(ltoperiod, floor((report_date - created_date) / 30)::INT + 1) - paidperiod)
            * monthly_payment
        )::DECIMAL(18, 2) AS owed
    FROM activity_log
    WHERE report_date = DATE '2025-03-31'
      AND status IS DISTINCT FROM 'PAIDOFF'
      AND ltoperiod IS NOT NULL
      AND created_date IS NOT NULL
    GROUP BY contract_number
    HAVING owed > 0
),
window_payments AS (
    SELECT *, sum(amount) OVER (PARTITION BY contract_number ORDER BY payment_date) AS paid_so_far
    FROM receipts
    WHERE payment_day BETWEEN DATE '2025-04-01' AND DATE '2025-04-05'
)
SELECT
    contract_number, owed,
    sum(amount)::DECIMAL(18, 2) AS paid,
    min(payment_date) FILTER (paid_so_far >= owed) AS cured_at
FROM debts JOIN window_payments USING (contract_number)
GROUP BY contract_number, owed
