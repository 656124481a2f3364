-- builds on: assessed_months
-- The published layout of the base table, under each report date.
SELECT DISTINCT
    report_date, contract_number, client_number, entry_date, tm_name, current_agent_id,
    customer_name, system_id, full_initial_payment, monthly_payment, upfront_days, prev_exp_pp,
    expected_paidperiod, previous_paidperiod, ltoperiod, paidperiod, total_days_activated,
    last_status_update, next_status_update, days_deficit, exp_payment_date, previous_payment_date,
    payment_count, total_charged_amount, payment_date, next_payment_date, payment_status,
    current_payment_status, advanced_status, owed_period, customer_state, customer_district,
    agent_district, total_advance, cur_advance_count, curr_month_collection,
    prev_collection_curr_month, overdue_payment, collection_interval, total_incentive_collection,
    current_for_advance, monthly_collection_status
FROM assessed_months
