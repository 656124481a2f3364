-- builds on: receipts
WITH bookings AS (
    SELECT
        contract_number, payment_date, amount,
        count(*) AS copies,
        lag(payment_date) OVER (PARTITION BY contract_number, amount ORDER BY payment_date)
            AS earlier
    FROM receipts
    GROUP BY contract_number, payment_date, amount
)
SELECT
    contract_number, payment_date, amount, copies,
    if(earlier >= payment_date - INTERVAL 600 SECOND, earlier, NULL) AS previous_at,
    (amount * if(previous_at IS NULL, copies - 1, copies))::DECIMAL(18, 2) AS excess_amount
FROM bookings
WHERE copies > 1 OR previous_at IS NOT NULL
