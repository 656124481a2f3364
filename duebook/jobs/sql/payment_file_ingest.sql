WITH fields AS (
    SELECT line_id, string_split(raw_line, ',') AS field FROM payment_files WHERE line_no > 1
),
parsed AS (
    SELECT
        *,
        try_strptime(field[2], '%Y-%m-%d') AS created,
        try_strptime(field[3], '%Y-%m-%d %H:%M:%S') AS paid,
        try_strptime(field[6], '%Y-%m-%d') AS booked
    FROM fields
),
judged AS (
    SELECT
        *,
        CASE
            WHEN len(field) <> 6 THEN 'field_count'
            WHEN NOT regexp_full_match(field[1], '[0-9]{0,18}') THEN 'contract_number'
            WHEN field[2] <> '' AND (
                year(created) >= 1900 AND strftime(created, '%Y-%m-%d') = field[2]
            ) IS NOT TRUE THEN 'created_date'
            WHEN field[3] <> '' AND (
                year(paid) >= 1900 AND strftime(paid, '%Y-%m-%d %H:%M:%S') = field[3]
            ) IS NOT TRUE THEN 'payment_date'
            WHEN NOT regexp_full_match(field[4], '(-?[0-9]{1,10}(\.[0-9]{1,2})?)?') THEN 'amount'
            WHEN (year(booked) >= 1900 AND strftime(booked, '%Y-%m-%d') = field[6]) IS NOT TRUE
                THEN 'report_date'
        END AS reject_reason,
        if(reject_reason IS NULL, field, NULL) AS accepted
    FROM parsed
)
SELECT
    line_id,
    nullif(accepted[1], '')::BIGINT AS contract_number,
    nullif(accepted[2], '')::DATE AS created_date,
    nullif(accepted[3], '')::TIMESTAMP AS payment_date,
    nullif(accepted[4], '')::DECIMAL(12, 2) AS amount,
    nullif(accepted[5], '') AS payment_classification,
    accepted[6]::DATE AS report_date,
    reject_reason
FROM judged
