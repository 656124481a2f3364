WITH states AS (
    SELECT contract_number, report_date, status, new_active_status
    FROM activity_log
    QUALIFY row_number() OVER (
        PARTITION BY contract_number, report_date
        ORDER BY last_status_update DESC NULLS LAST, status DESC NULLS LAST,
            new_active_status DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT
        *,
        row_number() OVER by_date AS snapshot_no,
        count(*) OVER (PARTITION BY contract_number) AS all_snapshots
    FROM states
    WINDOW by_date AS (PARTITION BY contract_number ORDER BY report_date)
    QUALIFY snapshot_no = 1
        OR status IS DISTINCT FROM lag(status) OVER by_date
        OR new_active_status IS DISTINCT FROM lag(new_active_status) OVER by_date
)
SELECT
    contract_number,
    report_date AS valid_from,
    lead(report_date) OVER by_date AS valid_to,
    status, new_active_status,
    coalesce(lead(snapshot_no) OVER by_date, all_snapshots + 1) - snapshot_no AS snapshots
FROM starts
WINDOW by_date AS (PARTITION BY contract_number ORDER BY report_date)
