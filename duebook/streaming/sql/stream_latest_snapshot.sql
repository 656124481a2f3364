SELECT
    contract_number, report_date, last_status_update, paidperiod, days_deficit,
    status, new_active_status
FROM activity_log
QUALIFY row_number() OVER (
    PARTITION BY contract_number
    ORDER BY report_date DESC, last_status_update DESC NULLS LAST, paidperiod DESC NULLS LAST,
        days_deficit DESC NULLS LAST, status DESC NULLS LAST, new_active_status DESC NULLS LAST
) = 1
