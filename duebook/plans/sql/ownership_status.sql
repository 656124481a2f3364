-- builds on: ageing_spool
SELECT contract_number, ltoperiod, paidperiod_ii, status, own_status
FROM ageing_spool
