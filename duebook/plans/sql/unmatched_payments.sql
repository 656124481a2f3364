SELECT
    contract_number, report_date,
    if(contract_number IS NULL, 'no_contract', 'unknown_contract') AS reason,
    count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    min(payment_date)::DATE AS first_payment_date,
    max(payment_date)::DATE AS last_payment_date
FROM daily_transactions ANTI JOIN contract_base USING (contract_number)
GROUP BY contract_number, report_date
