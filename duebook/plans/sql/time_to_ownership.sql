-- builds on: lease_terms, monthly_arrears
WITH ends AS (
    SELECT
        contract_number,
        coalesce(min(report_date) FILTER (bucket IN ('paid_off', 'lost')), max(report_date))
            AS report_date
    FROM monthly_arrears
    GROUP BY contract_number
),
counted AS (
    SELECT
        ltoperiod,
        greatest(floor((report_date - started_on) / 30), 0)::INT AS periods,
        count(*) FILTER (bucket = 'paid_off') AS owned,
        count(*) FILTER (bucket = 'lost') AS lost,
        count(*) FILTER (bucket NOT IN ('paid_off', 'lost')) AS censored
    FROM lease_terms
    JOIN ends USING (contract_number)
    JOIN monthly_arrears USING (contract_number, report_date)
    WHERE ltoperiod IS NOT NULL
    GROUP BY ALL
),
exposed AS (
    SELECT
        ltoperiod, periods,
        (sum(owned + lost + censored) OVER (PARTITION BY ltoperiod ORDER BY periods DESC))::BIGINT
            AS at_risk,
        owned, lost, censored
    FROM counted
),
surviving AS (
    SELECT
        *,
        product(1 - (owned + lost) / at_risk) OVER by_age AS still_open,
        product(1 - (owned + lost) / at_risk)
            OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_before
    FROM exposed
    WINDOW by_age AS (PARTITION BY ltoperiod ORDER BY periods)
)
SELECT
    * EXCLUDE (open_before),
    sum(owned / at_risk * coalesce(open_before, 1)) OVER (PARTITION BY ltoperiod ORDER BY periods)
        AS owner_probability
FROM surviving
