-- builds on: repayments, registered_contracts
WITH paying_days AS (
    SELECT customer_state, payment_day, count(*) AS payments, sum(amount) AS amount
    FROM repayments LEFT JOIN registered_contracts USING (contract_number)
    WHERE payment_day IS NOT NULL
    GROUP BY customer_state, payment_day
),
calendar AS (
    SELECT
        customer_state,
        unnest(generate_series(min(payment_day), max(payment_day), INTERVAL 1 DAY))::DATE
            AS payment_day
    FROM paying_days
    GROUP BY customer_state
),
all_days AS (
    SELECT
        calendar.*,
        coalesce(paying_days.payments, 0) AS payments,
        coalesce(paying_days.amount, 0)::DECIMAL(18, 2) AS amount
    FROM calendar
    LEFT JOIN paying_days
        ON paying_days.customer_state IS NOT DISTINCT FROM calendar.customer_state
        AND paying_days.payment_day = calendar.payment_day
)
SELECT
    *,
    (sum(amount) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(18, 2) AS amount_7d,
    (sum(amount) OVER (by_day RANGE INTERVAL 29 DAY PRECEDING))::DECIMAL(18, 2) AS amount_30d,
    (sum(amount) OVER (
        PARTITION BY customer_state, last_day(payment_day) ORDER BY payment_day
    ))::DECIMAL(18, 2) AS month_to_date
FROM all_days
WINDOW by_day AS (PARTITION BY customer_state ORDER BY payment_day)
