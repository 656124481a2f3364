-- builds on: repayments
WITH states AS (
    SELECT contract_number, report_date, max(paidperiod) AS paid, max(monthly_payment) AS price
    FROM activity_log
    GROUP BY contract_number, report_date
),
cash AS (
    SELECT contract_number, report_date, sum(amount) AS amount
    FROM repayments
    GROUP BY contract_number, report_date
)
SELECT
    this.contract_number, this.report_date,
    this.paid - earlier.paid AS periods_gained,
    (periods_gained * this.price)::DECIMAL(18, 2) AS credited,
    coalesce(cash.amount, 0)::DECIMAL(18, 2) AS collected,
    (collected - credited)::DECIMAL(18, 2) AS difference,
    if(difference > 0, 'cash_not_credited', 'credit_without_cash') AS finding
FROM states AS this
LEFT JOIN cash USING (contract_number, report_date)
JOIN states AS earlier
    ON earlier.contract_number = this.contract_number
    AND earlier.report_date = this.report_date - day(this.report_date)::INT
WHERE this.price > 0 AND abs(difference) >= this.price
