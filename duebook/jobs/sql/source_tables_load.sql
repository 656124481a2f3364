-- builds on: source_contract_numbers
SELECT
    table_name, report_date,
    count(is_row) AS rows_read,
    count(contract_number) AS rows_loaded,
    rows_read - rows_loaded AS rows_quarantined,
    count(DISTINCT contract_number) AS contracts
FROM (SELECT *, true AS is_row FROM source_contract_numbers)
FULL JOIN (VALUES ('contract_base'), ('forgiven_contracts'), ('defaulters_check'))
    AS always_listed (table_name) USING (table_name)
GROUP BY table_name, report_date
