-- builds on: ageing_spool
FROM ageing_spool
