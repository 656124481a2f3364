-- builds on: repayments
FROM repayments
WHERE contract_number IS NOT NULL AND payment_date IS NOT NULL AND amount > 0
