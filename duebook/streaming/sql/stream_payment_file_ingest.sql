-- builds on: payment_file_ingest
SELECT
    file_name,
    count(*) - count(reject_reason) AS accepted,
    count(reject_reason) AS rejected,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM payment_file_ingest JOIN payment_files USING (line_id)
GROUP BY file_name
