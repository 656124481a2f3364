-- builds on: monthly_arrears
WITH compared AS (
    SELECT
        dates.report_date,
        dates.report_date = contracts.first_seen AS is_first,
        later.bucket,
        coalesce(earlier.bucket NOT IN ('paid_off', 'lost'), false) AS was_open,
        coalesce(later.bucket NOT IN ('paid_off', 'lost'), false) AS is_open,
        if(was_open, earlier.outstanding, 0) AS owed_before,
        if(is_open, later.outstanding, 0) AS owed
    FROM (SELECT DISTINCT report_date FROM activity_log) AS dates
    JOIN (
        SELECT contract_number, min(report_date) AS first_seen FROM activity_log GROUP BY ALL
    ) AS contracts ON contracts.first_seen <= dates.report_date
    LEFT JOIN monthly_arrears AS earlier
        ON earlier.contract_number = contracts.contract_number
        AND earlier.report_date = dates.report_date - day(dates.report_date)::INT
    LEFT JOIN monthly_arrears AS later
        ON later.contract_number = contracts.contract_number
        AND later.report_date = dates.report_date
)
SELECT
    report_date,
    CASE
        WHEN NOT was_open THEN if(is_first, 'new', 'returned')
        WHEN NOT is_open THEN coalesce(bucket, 'missing')
        WHEN owed IS NULL OR owed_before IS NULL THEN 'unvalued'
        ELSE ['paid_down', 'unchanged', 'increased'][sign(owed - owed_before) + 2]
    END AS movement,
    count(*) AS contracts,
    sum(coalesce(owed_before, 0))::DECIMAL(18, 2) AS opening,
    sum(coalesce(owed, 0))::DECIMAL(18, 2) AS closing,
    (closing - opening)::DECIMAL(18, 2) AS net_change
FROM compared
WHERE was_open OR is_open
GROUP BY report_date, movement
