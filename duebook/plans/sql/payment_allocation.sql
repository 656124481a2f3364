-- builds on: instalment_schedule, running_receipts
WITH pieces AS (
    SELECT
        contract_number, payment_day, instalment_no,
        least(running_total, cumulative_due)
            - greatest(running_total - day_total, cumulative_due - amount_due) AS piece,
        CASE
            WHEN last_day(due_date) < last_day(payment_day) THEN 'overdue'
            WHEN last_day(due_date) = last_day(payment_day) THEN 'current'
            ELSE 'advance'
        END AS kind
    FROM running_receipts JOIN instalment_schedule USING (contract_number)
    WHERE piece > 0
)
SELECT contract_number, payment_day, instalment_no, piece::DECIMAL(18, 2) AS allocated, kind
FROM pieces
UNION ALL
SELECT
    contract_number, payment_day, NULL,
    (day_total - coalesce(sum(piece), 0))::DECIMAL(18, 2) AS left_over,
    'unallocated'
FROM running_receipts LEFT JOIN pieces USING (contract_number, payment_day)
GROUP BY contract_number, payment_day, day_total
HAVING left_over > 0
