-- builds on: receipts
WITH accounts AS (
    SELECT
        contract_number, report_date AS month_end,
        max(paidperiod) AS paid,
        max(ltoperiod) AS term,
        (max(monthly_payment) * 100)::BIGINT AS price
    FROM activity_log
    WHERE report_date = last_day(report_date)
    GROUP BY contract_number, report_date
    HAVING price > 0 AND paid <= term
),
windows AS (
    SELECT
        accounts.*,
        coalesce(sum(amount * 100) FILTER (payment_day <= month_end), 0)::BIGINT AS cash_before,
        (sum(amount * 100) FILTER (payment_day > month_end))::BIGINT AS grace_cash,
        max(payment_day) AS last_paid
    FROM accounts JOIN receipts USING (contract_number)
    WHERE payment_day <= month_end + 5
    GROUP BY ALL
)
SELECT
    month_end AS report_date, contract_number,
    least(
        term,
        (grace_cash + greatest(0, least(cash_before - (paid - 1) * price, price - 1))) // price
            + paid
    )::INT AS paidperiod,
    last_paid AS payment_date
FROM windows
WHERE last_paid > month_end
