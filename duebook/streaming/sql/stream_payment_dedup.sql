SELECT
    report_date, payment_classification,
    count(*) AS payments,
    count(DISTINCT contract_number) AS contracts,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT DISTINCT * FROM daily_transactions)
GROUP BY report_date, payment_classification
