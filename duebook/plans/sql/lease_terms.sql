SELECT
    contract_number,
    min(created_date) AS started_on,
    max(ltoperiod) AS ltoperiod,
    max(monthly_payment) AS price
FROM activity_log
WHERE tenure <> 'Outright plan'
GROUP BY contract_number
HAVING started_on IS NOT NULL
