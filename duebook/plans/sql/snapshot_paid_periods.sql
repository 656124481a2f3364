SELECT
    contract_number, report_date, status, ltoperiod,
    if(status = 'PAIDOFF' AND tenure <> 'Outright plan', ltoperiod, paidperiod) AS paidperiod,
    total_days_activated,
    last_status_update::DATE AS last_status_update,
    next_status_update::DATE AS next_status_update,
    days_deficit, lto_exit_date
FROM activity_log
WHERE report_date IN (DATE '2025-02-28', DATE '2025-03-31')
