-- builds on: source_contract_numbers
WITH distinct_counts (table_name, distinct_rows) AS (
    SELECT 'activity_log', count(*) FROM (SELECT DISTINCT * FROM activity_log)
    UNION ALL SELECT 'contract_base', count(*) FROM (SELECT DISTINCT * FROM contract_base)
    UNION ALL SELECT 'daily_transactions', count(*) FROM (SELECT DISTINCT * FROM daily_transactions)
    UNION ALL SELECT 'forgiven_contracts', count(*) FROM (SELECT DISTINCT * FROM forgiven_contracts)
    UNION ALL SELECT 'defaulters_check', count(*) FROM (SELECT DISTINCT * FROM defaulters_check)
),
totals AS (
    SELECT
        table_name, distinct_rows,
        count(source_contract_numbers.table_name) AS checked,
        count(contract_number) AS numbered,
        count(contract_number)
            FILTER (contract_number NOT IN (SELECT contract_number FROM contract_base)) AS dangling
    FROM distinct_counts LEFT JOIN source_contract_numbers USING (table_name)
    GROUP BY ALL
),
failures (table_name, check_name, failed) AS (
    SELECT table_name, 'null_contract', checked - numbered FROM totals
    UNION ALL
    SELECT table_name, 'repeated_row', checked - distinct_rows FROM totals
    UNION ALL
    SELECT table_name, 'unknown_contract', dangling FROM totals WHERE table_name <> 'contract_base'
    UNION ALL
    SELECT 'activity_log', 'overpaid', count(*) FROM activity_log WHERE paidperiod > ltoperiod
    UNION ALL
    SELECT 'activity_log', 'created_after_report', count(*)
    FROM activity_log
    WHERE created_date > report_date
    UNION ALL
    SELECT 'daily_transactions', 'incomplete', count(*)
    FROM daily_transactions
    WHERE payment_date IS NULL OR amount IS NULL
    UNION ALL
    SELECT 'daily_transactions', 'other_month', count(*)
    FROM daily_transactions
    WHERE last_day(payment_date) <> last_day(report_date)
    UNION ALL
    SELECT 'activity_log', 'label_spelling', count(*)
    FROM activity_log
    WHERE (status <> 'PAIDOFF' AND regexp_full_match(status, ' *[Pp][Aa][Ii][Dd][Oo][Ff][Ff] *'))
       OR (new_active_status NOT IN ('Active', 'Lost')
           AND regexp_full_match(new_active_status, ' *((?i:active)|[Ll][Oo][Ss][Tt]) *'))
       OR (tenure <> 'Outright plan' AND regexp_full_match(tenure, '(?i) *outright plan *'))
    UNION ALL
    SELECT 'contract_base', 'label_spelling', count(*)
    FROM contract_base
    WHERE tenure <> 'Outright plan' AND regexp_full_match(tenure, '(?i) *outright plan *')
    UNION ALL
    SELECT 'daily_transactions', 'label_spelling', count(*)
    FROM daily_transactions
    WHERE payment_classification NOT IN ('Repayment', 'Check')
      AND regexp_full_match(payment_classification, ' *((?i:repayment)|[Cc][Hh][Ee][Cc][Kk]) *')
)
SELECT table_name, check_name, checked, failed
FROM failures JOIN totals USING (table_name)
