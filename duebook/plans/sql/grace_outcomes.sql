-- builds on: incentive_base_table
-- Every pair of a base row and a grace check, graded once by each of the two carry rules.
WITH pairs AS MATERIALIZED (
    SELECT
        base.*,
        row_number() OVER () AS pair_no,
        checks.paidperiod AS checked,
        checks.payment_date AS checked_on
    FROM incentive_base_table AS base
    LEFT JOIN defaulters_check AS checks USING (contract_number)
),
carried AS (
    SELECT *, 'usual' AS carry_rule, if(checked > paidperiod, checked, paidperiod) AS paidperiod_ii
    FROM pairs
    UNION ALL
    SELECT *, 'strict', if(paidperiod > checked, paidperiod, checked)
    FROM pairs
),
measured AS (
    SELECT
        *,
        monthly_collection_status IN ('Unpaid', 'Revised Anniversary') AS pending,
        payment_date - exp_payment_date AS delay,
        if(paidperiod_ii > paidperiod AND checked_on IS NOT NULL, checked_on, DATE '2025-04-05')
            - exp_payment_date AS waited
    FROM carried
)
SELECT
    * EXCLUDE (checked, checked_on, pending, delay, waited),
    checked_on AS payment_date_ii,
    if(pending, waited, collection_interval)::INT AS final_collection_interval,
    '2025-04-05' AS report_reference_date,
    CASE
        WHEN NOT pending THEN monthly_collection_status
        WHEN monthly_collection_status <> 'Unpaid' AND days_deficit > 0 AND delay IS NOT NULL
            THEN if(delay <= 0, 'Ontime', if(delay <= 5, '1-5days Delay', '> 5days Delay Paid'))
        WHEN paidperiod_ii = expected_paidperiod AND checked_on IS NOT NULL AND waited IS NOT NULL
            THEN if(waited <= 5, '1-5days Delay', '> 5days Delay Paid')
        ELSE '> 5days Delay Unpaid'
    END AS final_collection_status,
    if(paidperiod_ii >= ltoperiod, 'Owner', 'LTO') AS own_status
FROM measured
