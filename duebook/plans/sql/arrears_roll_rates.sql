-- builds on: bucket_moves
SELECT
    report_date, from_bucket, to_bucket,
    count(*) AS contracts,
    coalesce(sum(outstanding), 0)::DECIMAL(18, 2) AS outstanding,
    count(*) / sum(count(*)) OVER (PARTITION BY report_date, from_bucket) AS roll_rate
FROM bucket_moves
GROUP BY report_date, from_bucket, to_bucket
