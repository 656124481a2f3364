-- builds on: incentive_base_backfill
WITH months AS (
    SELECT
        current_agent_id, report_date,
        count(DISTINCT contract_number) AS contracts,
        coalesce(sum(total_incentive_collection), 0)::DECIMAL(18, 2) AS incentive
    FROM incentive_base_backfill
    WHERE current_agent_id IS NOT NULL
    GROUP BY current_agent_id, report_date
)
SELECT
    this.*,
    earlier.incentive AS previous_incentive,
    (this.incentive - earlier.incentive)::DECIMAL(18, 2) AS incentive_change,
    (sum(this.incentive) OVER (
        PARTITION BY this.current_agent_id, year(this.report_date) ORDER BY this.report_date
    ))::DECIMAL(18, 2) AS year_to_date
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.current_agent_id = this.current_agent_id
    AND earlier.report_date = this.report_date - day(this.report_date)::INT
