-- builds on: repayments
-- The record of every contract and report date, with each month worked out on its own.
WITH snapshots AS (
    SELECT
        *,
        report_date - day(report_date)::INT AS opening_date,
        if(status = 'PAIDOFF' AND tenure <> 'Outright plan', ltoperiod, paidperiod) AS credited
    FROM activity_log
),
leases AS (
    FROM contract_base WHERE tenure <> 'Outright plan'
),
earning_months AS (
    SELECT DISTINCT contract_number, report_date AS closing_date, opening_date
    FROM snapshots JOIN leases USING (contract_number)
    WHERE leases.created_date <= opening_date
),
cash AS (
    SELECT
        contract_number, closing_date,
        max(payment_day) FILTER (report_date <= opening_date) AS previous_payment_date,
        max(payment_day) FILTER (report_date <= closing_date) AS last_payment_date,
        min(payment_day) FILTER (report_date = closing_date) AS min_payment_date,
        (sum(amount) FILTER (report_date = closing_date))::DECIMAL(18, 2) AS total_charged_amount,
        count(*) FILTER (report_date = closing_date) AS payment_count
    FROM earning_months JOIN repayments USING (contract_number)
    GROUP BY contract_number, closing_date, created_date
)
SELECT DISTINCT
    terms.report_date, terms.contract_number, terms.client_number,
    terms.created_date AS entry_date, terms.system_id, terms.full_initial_payment,
    terms.monthly_payment, terms.upfront_days,
    floor((terms.report_date - terms.created_date) / 30)::INT + 1 AS raw_expected,
    leases.current_tm AS tm_name, leases.current_agent_id,
    leases.first_name || ' ' || leases.last_name AS customer_name,
    leases.customer_state, leases.customer_district, leases.agent_district,
    opening.credited AS previous_paidperiod,
    closing.status, closing.ltoperiod, closing.credited AS paidperiod, closing.total_days_activated,
    closing.last_status_update::DATE AS last_status_update,
    closing.next_status_update::DATE AS next_status_update,
    closing.days_deficit, closing.lto_exit_date,
    cash.* EXCLUDE (contract_number, closing_date),
    revised.contractnumber IS NOT NULL AS forgiven, revised.new_anniversary_date
FROM snapshots AS terms
JOIN leases
    ON leases.contract_number = terms.contract_number AND leases.created_date <= terms.report_date
JOIN snapshots AS active
    ON active.contract_number = terms.contract_number AND active.report_date = terms.opening_date
JOIN snapshots AS opening
    ON opening.contract_number = terms.contract_number AND opening.report_date = terms.opening_date
JOIN snapshots AS closing
    ON closing.contract_number = terms.contract_number AND closing.report_date = terms.report_date
LEFT JOIN cash
    ON cash.contract_number = terms.contract_number AND cash.closing_date = terms.report_date
LEFT JOIN forgiven_contracts AS revised ON revised.contractnumber = terms.contract_number
WHERE terms.new_active_status <> 'Lost' AND active.new_active_status = 'Active'
