-- builds on: ageing_spool
SELECT
    contract_number, paidperiod_ii, payment_date_ii, final_collection_interval,
    final_collection_status, own_status,
    CASE
        WHEN monthly_collection_status NOT IN ('Unpaid', 'Revised Anniversary')
            THEN monthly_collection_status
        WHEN monthly_collection_status <> 'Unpaid' AND days_deficit > 0
            AND payment_date - exp_payment_date IS NOT NULL THEN final_collection_status
        ELSE '> 5days Delay Unpaid'
    END AS provisional_status,
    (
        SELECT count(DISTINCT greatest(least(payment_date, DATE '2025-04-05'), DATE '2025-04-01'))
        FROM defaulters_check
        WHERE defaulters_check.contract_number = ageing_spool.contract_number
    )::INT AS updates
FROM ageing_spool
