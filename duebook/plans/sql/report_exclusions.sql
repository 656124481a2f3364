WITH known AS (
    SELECT contract_number FROM contract_base UNION SELECT contract_number FROM activity_log
),
leases AS (FROM contract_base WHERE tenure <> 'Outright plan'),
closing AS (FROM activity_log WHERE report_date = DATE '2025-03-31'),
opening AS (FROM activity_log WHERE report_date = DATE '2025-02-28')
SELECT
    contract_number,
    CASE
        WHEN contract_number NOT IN (SELECT contract_number FROM contract_base) THEN 'not_in_base'
        WHEN contract_number NOT IN (SELECT contract_number FROM leases) THEN 'not_lease'
        WHEN contract_number NOT IN (
            SELECT contract_number FROM leases WHERE created_date <= DATE '2025-03-31'
        ) THEN 'not_started'
        WHEN contract_number NOT IN (SELECT contract_number FROM closing) THEN 'no_current_snapshot'
        WHEN contract_number NOT IN (
            SELECT contract_number FROM closing WHERE new_active_status <> 'Lost'
        ) THEN 'lost'
        WHEN contract_number NOT IN (SELECT contract_number FROM opening)
            THEN 'no_previous_snapshot'
        WHEN contract_number NOT IN (
            SELECT contract_number FROM opening WHERE new_active_status = 'Active'
        ) THEN 'not_active_before'
        ELSE 'reported'
    END AS outcome
FROM known
