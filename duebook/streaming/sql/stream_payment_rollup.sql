-- builds on: payment_rollup
FROM payment_rollup
