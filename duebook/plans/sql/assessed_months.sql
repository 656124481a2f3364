-- builds on: contract_month_history
-- Every contract-month record with the results of all monthly rules.
WITH named AS (
    SELECT
        *,
        paidperiod AS paid, previous_paidperiod AS paid_before, ltoperiod AS term,
        monthly_payment::DECIMAL(28, 2) AS price,
        report_date - day(report_date)::INT AS opening_date,
        floor((opening_date - entry_date) / 30)::INT + 1 AS begun_before,
        if(raw_expected > term, term, raw_expected) AS due,
        if(begun_before > term, term, begun_before) AS due_before,
        report_date - if(forgiven, new_anniversary_date, entry_date) AS cycle_days,
        report_date - ((cycle_days % 30 + 30) % 30)::INT AS cycle_start,
        if(NOT forgiven AND paid = term, lto_exit_date, cycle_start) AS due_on,
        if(NOT forgiven AND paid = term, lto_exit_date, cycle_start + 30) AS next_due_on,
        coalesce(min_payment_date, last_payment_date) AS paid_on,
        (paid_on - due_on)::INT AS delay,
        coalesce(paid = term OR paid >= due, false) AS settled
    FROM contract_month_history
),
ruled AS (
    SELECT
        *,
        if(raw_expected > term AND paid >= term, 0, paid - raw_expected) AS advanced_status,
        if(paid >= term, 0, raw_expected - paid) AS owed_period,
        list_position([
            paid >= due AND paid_on <= due_on,
            paid >= due AND previous_payment_date > entry_date,
            paid_before >= due,
            status = 'PAIDOFF' AND paid = term AND paid_on <= lto_exit_date,
            status = 'PAIDOFF' AND paid = term AND paid_on > lto_exit_date,
            paid >= due AND payment_count > 0 AND paid_on > due_on,
            status <> 'PAIDOFF' AND days_deficit <= 0 AND paid < due
                AND next_status_update <= opening_date,
            status <> 'PAIDOFF' AND days_deficit <= 0 AND due_on > paid_on,
            forgiven AND paid < due AND next_due_on > report_date,
            true
        ], true)::INT AS rule_no,
        CASE
            WHEN due_before > paid_before AND due > paid THEN 0
            WHEN paid_before = paid THEN 0
            WHEN due - due_before > 1 AND due_before < paid_before AND paid_before < paid
                AND paid <= due THEN 0
            WHEN due_before < paid_before AND paid_before < paid THEN paid - paid_before
            WHEN paid < due THEN 0
            ELSE paid - due
        END AS cur_advance_count,
        if(paid_before >= due, 0, if(settled AND payment_count > 0, price, 0)) AS this_month,
        if(
            paid_before >= due OR (due - due_before > 1 AND paid_before > due_before AND settled),
            price, 0
        ) AS prepaid,
        CASE
            WHEN due_before > paid_before AND paid >= due THEN (due_before - paid_before) * price
            WHEN due - due_before > 1 AND payment_count > 0 AND NOT settled
                THEN payment_count * price
            WHEN due_before > paid_before AND paid < due THEN total_charged_amount
            ELSE 0
        END AS recovered
    FROM named
)
SELECT
    *,
    due AS expected_paidperiod, due_before AS prev_exp_pp,
    if(settled, 'Yes', 'No') AS payment_status,
    due_on AS exp_payment_date, next_due_on AS next_exp_payment_date, paid_on AS payment_date,
    coalesce(next_due_on, next_status_update) AS next_payment_date,
    CASE
        WHEN rule_no <= 4 THEN 'Ontime Repayment'
        WHEN rule_no <= 6 THEN 'Delayed Repayment'
        WHEN rule_no = 9 THEN 'Revised Anniversary'
        ELSE 'Defaulter'
    END AS current_payment_status,
    if(paid > due, advanced_status * price, 0)::DECIMAL(18, 2) AS total_advance,
    (cur_advance_count * price)::DECIMAL(18, 2) AS current_for_advance,
    this_month::DECIMAL(18, 2) AS curr_month_collection,
    prepaid::DECIMAL(18, 2) AS prev_collection_curr_month,
    recovered::DECIMAL(18, 2) AS overdue_payment,
    if(payment_count = 1, price, if(
        payment_count > 1 AND recovered + this_month > total_charged_amount,
        total_charged_amount, prepaid + recovered + this_month
    ))::DECIMAL(18, 2) AS total_incentive_collection,
    if(rule_no <= 4, -99, if(rule_no <= 6, delay, abs(days_deficit))) AS collection_interval,
    CASE
        WHEN collection_interval = -99 AND advanced_status > 0 THEN 'Ontime'
        WHEN rule_no <= 4 AND advanced_status = 0 AND delay IS NOT NULL
            THEN if(delay <= 0, 'Ontime', if(delay <= 5, '1-5days Delay', '> 5days Delay Paid'))
        WHEN rule_no IN (5, 6) AND delay <> 0
            THEN if(delay BETWEEN 1 AND 5, '1-5days Delay', '> 5days Delay Paid')
        WHEN rule_no IN (7, 8, 10) THEN 'Unpaid'
        ELSE current_payment_status
    END AS monthly_collection_status
FROM ruled
