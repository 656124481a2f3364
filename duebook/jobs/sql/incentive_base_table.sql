-- builds on: incentive_base_backfill
SELECT * EXCLUDE (report_date)
FROM incentive_base_backfill
WHERE report_date = DATE '2025-03-31'
