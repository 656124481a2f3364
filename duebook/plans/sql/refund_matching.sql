-- builds on: receipts
SELECT
    refund.contract_number, refund.payment_date AS refund_at, refund.amount,
    if(paid.payment_date >= refund_at - INTERVAL 720 HOUR, paid.payment_date, NULL) AS matched_at,
    last_day(matched_at) < last_day(refund_at) AS earlier_month
FROM (FROM daily_transactions WHERE payment_classification = 'Refund') AS refund
ASOF LEFT JOIN receipts AS paid
    ON paid.contract_number = refund.contract_number
    AND paid.amount = abs(refund.amount)
    AND paid.payment_date <= refund.payment_date
