-- builds on: grace_outcomes
SELECT
    usual.contract_number, usual.paidperiod, usual.paidperiod_ii,
    staged.paidperiod_ii AS paidperiod_ii_strict, usual.payment_date_ii
FROM grace_outcomes AS usual JOIN grace_outcomes AS staged USING (pair_no)
WHERE usual.carry_rule = 'usual' AND staged.carry_rule = 'strict'
