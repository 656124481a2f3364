-- builds on: repayments, registered_contracts
SELECT
    current_agent_id, payment_day,
    count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    count(*) FILTER (last_day(report_date) > last_day(payment_day)) AS booked_late
FROM repayments LEFT JOIN registered_contracts USING (contract_number)
WHERE payment_day IS NOT NULL
GROUP BY current_agent_id, payment_day
