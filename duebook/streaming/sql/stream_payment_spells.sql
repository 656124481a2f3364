-- builds on: receipts
WITH gaps AS (
    SELECT
        *,
        payment_day - lag(payment_day) OVER (PARTITION BY contract_number ORDER BY payment_day)
            AS silence
    FROM receipts
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (silence > 35) OVER (PARTITION BY contract_number ORDER BY payment_day)
            AS spell_no
    FROM gaps
)
SELECT
    contract_number,
    min(payment_day) AS first_day,
    max(payment_day) AS last_day,
    count(*) AS payments,
    sum(amount)::DECIMAL(18, 2) AS amount,
    DATE '2025-04-05' - max(payment_day) > 35 AS lapsed
FROM numbered
GROUP BY contract_number, spell_no
