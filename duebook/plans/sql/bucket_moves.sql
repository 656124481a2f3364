-- builds on: monthly_arrears
SELECT
    this.contract_number, this.report_date, this.outstanding,
    this.bucket AS from_bucket, later.bucket AS to_bucket
FROM monthly_arrears AS this
JOIN monthly_arrears AS later
    ON later.contract_number = this.contract_number
    AND later.report_date = last_day(last_day(this.report_date) + 1)
