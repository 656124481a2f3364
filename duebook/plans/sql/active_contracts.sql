SELECT DISTINCT
    contract_number, client_number, created_date AS entry_date, system_id,
    full_initial_payment, monthly_payment, upfront_days,
    day(created_date)::INT AS created_day,
    floor((report_date - created_date) / 30)::INT + 1 AS raw_expected
FROM activity_log AS closing
WHERE report_date = DATE '2025-03-31'
  AND new_active_status <> 'Lost'
  AND EXISTS (
      FROM activity_log AS opening
      WHERE opening.contract_number = closing.contract_number
        AND opening.report_date = DATE '2025-02-28'
        AND opening.new_active_status = 'Active'
  )
