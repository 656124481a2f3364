-- builds on: repayments, monthly_arrears
WITH fresh_starts AS (
    SELECT
        contractnumber,
        min(new_anniversary_date) AS anniversary,
        count(DISTINCT new_anniversary_date)::INT AS revisions
    FROM forgiven_contracts
    WHERE contractnumber IS NOT NULL AND new_anniversary_date IS NOT NULL
    GROUP BY contractnumber
)
SELECT
    contractnumber AS contract_number, anniversary, revisions,
    (
        SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM repayments
        WHERE contract_number = contractnumber
          AND payment_day BETWEEN anniversary - 90 AND anniversary - 1
    ) AS paid_before,
    (
        SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM repayments
        WHERE contract_number = contractnumber
          AND payment_day BETWEEN anniversary AND anniversary + 89
    ) AS paid_after,
    anniversary + 89 <= DATE '2025-03-31' AS fully_observed,
    (
        SELECT bucket FROM monthly_arrears
        WHERE contract_number = contractnumber AND report_date = DATE '2025-03-31'
    ) AS bucket
FROM fresh_starts
