-- builds on: repayments
WITH windows AS (
    SELECT
        contract_number,
        payment_day - day(payment_day)::INT AS dues_month,
        count(*) AS payments,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
        max(payment_day) AS last_payment_date
    FROM repayments
    WHERE contract_number IS NOT NULL AND day(payment_day) <= 5
    GROUP BY ALL
),
prices AS (
    SELECT contract_number, report_date AS dues_month, max(monthly_payment) AS price
    FROM activity_log
    GROUP BY ALL
    HAVING price > 0
)
SELECT
    windows.*,
    (greatest(amount, 0) * 100)::BIGINT // (price * 100)::BIGINT AS periods_covered
FROM windows LEFT JOIN prices USING (contract_number, dues_month)
