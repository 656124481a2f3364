-- builds on: ageing_spool
SELECT
    contract_number,
    min(entry_date) AS entry_date,
    max(ltoperiod) AS ltoperiod,
    count(*) FILTER (paidperiod >= ltoperiod) = 0 AS in_grace,
    if(in_grace, DATE '2025-04-05', DATE '2025-03-31') AS completed_by,
    max(ltoperiod - expected_paidperiod) AS periods_early
FROM ageing_spool
WHERE own_status = 'Owner'
  AND contract_number NOT IN (
      SELECT contract_number FROM ageing_spool WHERE previous_paidperiod >= ltoperiod
  )
GROUP BY contract_number
