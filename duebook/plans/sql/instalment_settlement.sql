-- builds on: instalment_schedule, running_receipts
SELECT
    contract_number, instalment_no, due_date,
    min(payment_day) FILTER (running_total >= cumulative_due) AS settled_date,
    (settled_date - due_date)::INT AS days_late,
    CASE
        WHEN days_late > 5 THEN '> 5days Delay Paid'
        WHEN days_late > 0 THEN '1-5days Delay'
        WHEN days_late <= 0 THEN 'Ontime'
        WHEN due_date <= DATE '2025-03-31' THEN 'Unpaid'
        ELSE 'Not due'
    END AS outcome
FROM instalment_schedule LEFT JOIN running_receipts USING (contract_number)
GROUP BY contract_number, instalment_no, due_date
