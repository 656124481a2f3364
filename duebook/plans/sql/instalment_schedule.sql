-- builds on: lease_terms
SELECT
    contract_number, instalment_no,
    started_on + 30 * (instalment_no - 1) AS due_date,
    price AS amount_due,
    ((instalment_no - 1) * price)::DECIMAL(18, 2) AS cumulative_due
FROM (SELECT *, unnest(generate_series(2, ltoperiod))::INT AS instalment_no FROM lease_terms)
WHERE price > 0
