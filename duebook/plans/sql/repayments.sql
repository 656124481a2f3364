SELECT *, payment_date::DATE AS payment_day
FROM daily_transactions
WHERE payment_classification IN ('Repayment', 'Check')
