-- builds on: incentive_base_backfill
WITH statuses AS (
    SELECT
        contract_number, report_date,
        CASE count(DISTINCT monthly_collection_status)
            WHEN 1 THEN min(monthly_collection_status) ELSE 'Conflicting'
        END AS status
    FROM incentive_base_backfill
    GROUP BY contract_number, report_date
),
steps AS (
    SELECT DISTINCT report_date AS closing_date, report_date - day(report_date)::INT AS opening_date
    FROM statuses
    WHERE opening_date IN (SELECT report_date FROM statuses)
),
moves AS (
    SELECT
        closing_date,
        coalesce(min(status) FILTER (report_date = opening_date), 'Absent') AS from_status,
        coalesce(min(status) FILTER (report_date = closing_date), 'Absent') AS to_status
    FROM steps JOIN statuses ON report_date IN (opening_date, closing_date)
    GROUP BY closing_date, contract_number
)
SELECT
    closing_date AS report_date, from_status, to_status,
    count(*) AS contracts,
    count(*) / sum(count(*)) OVER (PARTITION BY closing_date, from_status) AS share
FROM moves
GROUP BY closing_date, from_status, to_status
