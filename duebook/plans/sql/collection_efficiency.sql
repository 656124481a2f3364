-- builds on: payment_allocation, registered_contracts
WITH dues AS (
    SELECT
        contract_number, amount_due AS due,
        last_day(due_date) AS due_month,
        sum(allocated) FILTER (payment_day <= last_day(due_date)) AS in_time,
        sum(allocated) FILTER (payment_day > last_day(due_date)) AS later
    FROM instalment_schedule LEFT JOIN payment_allocation USING (contract_number, instalment_no)
    WHERE due_date <= DATE '2025-03-31'
    GROUP BY contract_number, instalment_no, due_date, amount_due
)
SELECT
    due_month, customer_state,
    count(*) AS instalments,
    sum(due)::DECIMAL(18, 2) AS amount_due,
    coalesce(sum(in_time), 0)::DECIMAL(18, 2) AS collected_in_time,
    coalesce(sum(later), 0)::DECIMAL(18, 2) AS collected_later,
    collected_in_time::DOUBLE / amount_due::DOUBLE AS efficiency
FROM dues LEFT JOIN registered_contracts USING (contract_number)
GROUP BY due_month, customer_state
