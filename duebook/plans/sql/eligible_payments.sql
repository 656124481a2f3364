-- builds on: repayments
SELECT * EXCLUDE (payment_day)
FROM repayments
WHERE EXISTS (
    FROM contract_base AS lease
    WHERE lease.contract_number = repayments.contract_number
      AND lease.tenure <> 'Outright plan'
      AND lease.created_date <= DATE '2025-02-28'
)
