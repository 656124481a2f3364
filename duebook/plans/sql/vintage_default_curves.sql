-- builds on: lease_terms, monthly_arrears
WITH defaults AS (
    SELECT contract_number, date_trunc('month', min(report_date)) AS default_month
    FROM monthly_arrears
    WHERE bucket IN ('over_90', 'lost')
    GROUP BY contract_number
),
ages AS (
    SELECT
        contract_number,
        date_trunc('month', started_on)::DATE AS cohort,
        unnest(generate_series(0, date_diff('month', cohort, DATE '2025-03-01')))::INT
            AS months_on_book
    FROM lease_terms
)
SELECT
    cohort, months_on_book,
    count(*) AS contracts,
    count(*) FILTER (default_month <= cohort + to_months(months_on_book)) AS defaulted,
    defaulted / contracts AS default_rate
FROM ages LEFT JOIN defaults USING (contract_number)
GROUP BY cohort, months_on_book
