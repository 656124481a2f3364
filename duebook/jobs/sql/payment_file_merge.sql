-- builds on: payment_file_ingest
WITH offered AS (
    SELECT * EXCLUDE (line_id, reject_reason) FROM payment_file_ingest WHERE reject_reason IS NULL
),
fates AS (
    SELECT *, 'held' AS fate FROM daily_transactions
    UNION ALL
    SELECT *, 'inserted' FROM (FROM offered EXCEPT ALL FROM daily_transactions)
    UNION ALL
    SELECT *, 'skipped' FROM (FROM offered INTERSECT ALL FROM daily_transactions)
)
SELECT
    report_date,
    count(*) FILTER (fate = 'held') AS rows_before,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(*) FILTER (fate = 'skipped') AS rows_skipped,
    count(*) FILTER (fate <> 'skipped') AS rows_after,
    coalesce(sum(amount) FILTER (fate <> 'skipped'), 0)::DECIMAL(18, 2) AS amount_after
FROM fates
GROUP BY report_date
