SELECT DISTINCT late.contract_number, late.report_date, sound.report_date AS previous_report_date
FROM activity_log AS late
JOIN activity_log AS sound
    ON sound.contract_number = late.contract_number
    AND sound.report_date = late.report_date - day(late.report_date)::INT
WHERE late.days_deficit < -5 AND late.status IS DISTINCT FROM 'PAIDOFF' AND sound.days_deficit >= -5
