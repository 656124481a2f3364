WITH entries AS (
    SELECT
        contract_number, payment_date,
        count(*) AS transactions,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
    FROM daily_transactions
    WHERE contract_number IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY contract_number, payment_date
)
SELECT
    contract_number, payment_date,
    row_number() OVER by_time AS entry_no,
    transactions, amount,
    (sum(amount) OVER by_time)::DECIMAL(18, 2) AS running_total,
    (payment_date::DATE - lag(payment_date::DATE) OVER by_time)::INT AS days_since_previous
FROM entries
WINDOW by_time AS (PARTITION BY contract_number ORDER BY payment_date)
