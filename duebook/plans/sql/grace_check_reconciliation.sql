-- builds on: repayments
WITH records AS (
    SELECT contract_number, true AS is_check, payment_date AS paid_on, NULL AS cash
    FROM defaulters_check
    UNION ALL
    SELECT contract_number, false, payment_day, amount
    FROM repayments
    WHERE payment_day BETWEEN DATE '2025-04-01' AND DATE '2025-04-05'
)
SELECT
    contract_number,
    count(*) FILTER (is_check) AS check_rows,
    count(*) FILTER (NOT is_check) AS payments,
    coalesce(sum(cash), 0)::DECIMAL(18, 2) AS amount,
    max(paid_on) FILTER (is_check) AS check_date,
    max(paid_on) FILTER (NOT is_check) AS ledger_date,
    CASE
        WHEN check_date IS NOT DISTINCT FROM ledger_date THEN 'agrees'
        WHEN check_date IS NULL THEN 'missing_in_check'
        WHEN ledger_date IS NULL THEN 'missing_in_ledger'
        ELSE 'date_differs'
    END AS finding
FROM records
WHERE contract_number IS NOT NULL
GROUP BY contract_number
