"""Point-in-time numeric features for each account at each month end.

Features only use rows reported up to their own `report_date`, which prevents future data from
leaking into training. Values are clipped so that outliers, such as an amount 100 times too large,
do not dominate the fit. Nulls are imputed with zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import periods_started
from duebook.functions.money import coalesce_zero, safe_divide
from duebook.operators import arrears, payments
from duebook.period import GRACE_DAYS, MINOR_DELAY_DAYS, PERIOD_DAYS

# Cap on the amount paid in one month, measured in instalments.
MAX_PERIODS = 3.0


def build_account_history(
    activity_log: DataFrame,
    transactions: DataFrame,
    *,
    months_without_snapshot: bool = False,
) -> DataFrame:
    """Join month-end account snapshots to monthly payment totals and add `periods_paid`."""
    join_type = "full" if months_without_snapshot else "left"
    return (
        arrears.build_account_months(activity_log)
        .join(
            payments.aggregate_monthly_totals(transactions),
            ["contract_number", "report_date"],
            join_type,
        )
        .withColumns(
            {"payments": coalesce_zero("payments"), "amount": coalesce_zero("amount")}
        )
        .withColumn("periods_paid", amount_in_periods(F.col("amount")))
    )


def amount_in_periods(amount: Column) -> Column:
    """Convert `amount` to a number of monthly instalments, clipped to [0, `MAX_PERIODS`]."""
    return clip(safe_divide(amount, F.col("monthly_payment")), 0.0, MAX_PERIODS)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [`low`, `high`], treating null as zero."""
    return F.least(F.greatest(coalesce_zero(value), F.lit(low)), F.lit(high))


def with_features(history: DataFrame) -> DataFrame:
    """Add `features`, a struct of doubles, using windows over each contract's month ends."""
    contract_window = Window.partitionBy("contract_number").orderBy("report_date")
    days_left = F.col("days_deficit")
    days_overdue = F.col("days_overdue")
    paid_periods = F.col("paidperiod")
    periods_left = F.col("ltoperiod") - paid_periods
    days_since_payment = F.datediff(
        "report_date", F.max("last_payment_date").over(contract_window)
    )

    def cumulative_share(condition: Column) -> Column:
        return F.avg(coalesce_zero(condition.cast("int"))).over(contract_window)

    features = {
        "days_left": clip(days_left, 0, PERIOD_DAYS),
        "nearly_prepaid": days_left >= PERIOD_DAYS - MINOR_DELAY_DAYS,
        "prepaid": days_left > PERIOD_DAYS,
        "minor_days_overdue": clip(days_overdue, 0, MINOR_DELAY_DAYS),
        "days_overdue": F.log1p(days_overdue),
        "days_overdue_before": F.log1p(F.lag(days_overdue).over(contract_window)),
        "periods_behind": clip(
            periods_started("lease_start", "report_date") - paid_periods, -3, 6
        ),
        "periods_left": clip(periods_left, 0, 3),
        "nothing_to_pay": (periods_left <= 0) | (F.col("monthly_payment") <= 0),
        "months_seen": F.log(F.count("*").over(contract_window)),
        "late_share": cumulative_share(days_overdue > MINOR_DELAY_DAYS),
        "minor_share": cumulative_share(days_overdue.between(1, MINOR_DELAY_DAYS)),
        "paying_share": cumulative_share(F.col("payments") > 0),
        "split_share": cumulative_share(F.col("payments") > 1),
        "early_share": cumulative_share(
            F.dayofmonth("first_payment_date") <= GRACE_DAYS
        ),
        "payments": F.log1p(clip(F.col("payments"), 0, PERIOD_DAYS)),
        "periods_paid": F.col("periods_paid"),
        "usual_periods_paid": F.avg("periods_paid").over(contract_window),
        "idle_days": F.log1p(clip(days_since_payment, 0, 365)),
        "never_paid": days_since_payment.isNull(),
    }
    feature_cols = (
        coalesce_zero(value.cast("double")).alias(name)
        for name, value in features.items()
    )
    return history.withColumn("features", F.struct(*feature_cols))
