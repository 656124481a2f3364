-- builds on: assessed_months
SELECT DISTINCT contract_number, total_advance, cur_advance_count, current_for_advance
FROM assessed_months
WHERE report_date = DATE '2025-03-31'
