-- builds on: monthly_arrears
FROM monthly_arrears
WHERE bucket NOT IN ('paid_off', 'lost')
