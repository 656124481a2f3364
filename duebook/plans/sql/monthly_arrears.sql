SELECT
    contract_number, report_date,
    if(min(days_deficit) > 0, 0, -min(days_deficit)) AS days_overdue,
    CASE
        WHEN bool_or(status = 'PAIDOFF') THEN 'paid_off'
        WHEN bool_or(new_active_status = 'Lost') THEN 'lost'
        WHEN days_overdue > 90 THEN 'over_90'
        WHEN days_overdue > 60 THEN '61-90'
        WHEN days_overdue > 30 THEN '31-60'
        WHEN days_overdue > 5 THEN '6-30'
        WHEN days_overdue > 0 THEN '1-5'
        WHEN days_overdue = 0 THEN 'current'
        ELSE 'unknown'
    END AS bucket,
    if(
        bucket = 'paid_off', 0,
        if(max(ltoperiod) < max(paidperiod), 0, max(ltoperiod) - max(paidperiod))
            * max(monthly_payment)
    )::DECIMAL(18, 2) AS outstanding
FROM activity_log
GROUP BY contract_number, report_date
