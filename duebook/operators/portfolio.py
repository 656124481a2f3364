"""Portfolio credit risk: balances at risk, roll rates, default streaks and client exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import month_index
from duebook.functions.money import coalesce_zero, safe_divide, total
from duebook.functions.terms import is_paid_off, payment_day
from duebook.operators import arrears, payments
from duebook.operators.register import with_registered
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import MINOR_DELAY_DAYS, ReportPeriod, is_month_end
from duebook.storage.tables import collect_report_dates

# Days-overdue thresholds above which a balance is reported as at risk.
RISK_THRESHOLD_DAYS = (5, 30, 90)
# Payments are compared over this many days on either side of a revised anniversary.
FORGIVENESS_WINDOW_DAYS = 90


def compute_portfolio_at_risk(
    activity_log: DataFrame, contract_base: DataFrame
) -> DataFrame:
    """Compute the outstanding and overdue balances of open contracts per month and state."""
    overdue_totals = (
        total(F.when(F.col("days_overdue") > days, F.col("outstanding"))).alias(
            f"overdue_{days}"
        )
        for days in RISK_THRESHOLD_DAYS
    )
    return (
        arrears.build_account_months(activity_log)
        .filter(arrears.is_open())
        .transform(with_registered, contract_base, "customer_state")
        .groupBy("report_date", "customer_state")
        .agg(
            F.count("*").alias("contracts"),
            total("outstanding").alias("outstanding"),
            *overdue_totals,
        )
        .withColumn("par_30", safe_divide(F.col("overdue_30"), F.col("outstanding")))
    )


def compute_roll_rates(activity_log: DataFrame) -> DataFrame:
    """Compute contract counts, balances and roll rates for each month-to-month bucket transition."""
    from_bucket_window = Window.partitionBy("report_date", "from_bucket")
    return (
        arrears.get_bucket_transitions(arrears.build_account_months(activity_log))
        .groupBy("report_date", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("contracts"), total("outstanding").alias("outstanding"))
        .withColumn(
            "roll_rate",
            safe_divide(
                F.col("contracts"), F.sum("contracts").over(from_bucket_window)
            ),
        )
    )


def compute_default_streaks(
    activity_log: DataFrame, period: ReportPeriod, chronic_run: int = 3
) -> DataFrame:
    """Summarise each contract's streaks of significantly late months and assign a payer class."""
    month = F.col("month")
    deficit = F.col("deficit")
    streak_length = F.col("length")
    is_late = deficit < -MINOR_DELAY_DAYS
    is_minor_delay = deficit.between(-MINOR_DELAY_DAYS, -1)
    # Gaps and islands: the month index minus the running late count is constant within a streak.
    running_late_count = F.count_if(is_late).over(
        Window.partitionBy("contract_number").orderBy(month)
    )
    is_current_streak = F.col("last_month") == month_index(F.lit(period.month_end))
    metrics = {
        "minor_months": F.sum("minor"),
        "late_months": F.sum(streak_length),
        "runs": F.count("run"),
        "longest_run": F.max(streak_length),
        "current_run": coalesce_zero(F.max(F.when(is_current_streak, streak_length))),
    }
    payer_class = (
        F.when(F.col("longest_run") >= chronic_run, "chronic")
        .when(F.col("late_months") > 0, "occasional")
        .when(F.col("minor_months") > 0, "minor")
        .otherwise("clean")
    )
    return (
        activity_log.filter(~is_paid_off())
        .groupBy("contract_number", month_index("report_date").alias("month"))
        .agg(F.min("days_deficit").alias("deficit"))
        .withColumn("run", F.when(is_late, month - running_late_count))
        .groupBy("contract_number", "run")
        .agg(
            F.count_if(is_late).alias("length"),
            F.count_if(is_minor_delay).alias("minor"),
            F.max(month).alias("last_month"),
        )
        .groupBy("contract_number")
        .agg(*(metric.cast("int").alias(name) for name, metric in metrics.items()))
        .withColumn("payer_class", payer_class)
    )


def compute_client_exposure(activity_log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute each client's total outstanding balance and flag selective default.

    A client is in selective default when current on one contract but defaulting on another.
    """
    bucket = F.col("bucket")
    bad_contract_count = F.count_if(
        (bucket == arrears.LOST) | (F.col("days_overdue") > MINOR_DELAY_DAYS)
    )
    return (
        arrears.build_account_months(
            filter_by_report_dates(activity_log, period.month_end)
        )
        .filter((bucket != arrears.PAID_OFF) & F.col("client_number").isNotNull())
        .groupBy("client_number")
        .agg(
            F.count("*").alias("contracts"),
            total("outstanding").alias("outstanding"),
            F.max("days_overdue").alias("worst_days_overdue"),
            bad_contract_count.alias("bad_contracts"),
            ((bad_contract_count > 0) & F.bool_or(bucket == arrears.CURRENT)).alias(
                "selective_default"
            ),
        )
    )


def aggregate_collections_by_bucket(
    activity_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate each month's repayments by the contract's last reported arrears bucket.

    Snapshots and payment totals are unioned into one timeline per contract and the bucket is
    forward-filled, which avoids a range join.
    """
    # A snapshot holds end-of-day state, so it takes effect the next day.
    buckets = arrears.build_account_months(activity_log).select(
        "contract_number", F.date_add("report_date", 1).alias("since"), "bucket"
    )
    # Aggregate payments by month, or by day for months that have a snapshot before month end.
    daily_grain_months = [
        day.replace(day=1)
        for day in collect_report_dates(activity_log)
        if not is_month_end(day)
    ]
    month = F.trunc(payment_day(), "month")
    effective_date = F.when(month.isin(daily_grain_months), payment_day()).otherwise(
        month
    )
    running_window = (
        Window.partitionBy("contract_number")
        .orderBy("since", F.col("bucket").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_bucket = F.last("bucket", ignorenulls=True).over(running_window)
    return (
        payments.filter_repayments(transactions)
        .filter(F.col("payment_date").isNotNull())
        .groupBy("contract_number", effective_date.alias("since"))
        .agg(F.count("*").alias("payments"), total("amount").alias("amount"))
        .unionByName(buckets, allowMissingColumns=True)
        .withColumn("bucket", F.coalesce(latest_bucket, F.lit("no_snapshot")))
        .filter(F.col("payments").isNotNull())
        .groupBy(F.last_day("since").alias("payment_month"), "bucket")
        .agg(
            F.sum("payments").alias("payments"),
            F.count_distinct("contract_number").alias("contracts"),
            total("amount").alias("amount"),
        )
    )


def compute_forgiveness_outcomes(
    activity_log: DataFrame,
    transactions: DataFrame,
    forgiven_contracts: DataFrame,
    period: ReportPeriod,
) -> DataFrame:
    """Total each forgiven contract's payments before and after its first revised anniversary.

    The result also includes the contract's arrears bucket at month end.
    """
    forgiven = forgiven_contracts.withColumnRenamed("contractnumber", "contract_number")
    revisions = forgiven.dropna().distinct()
    first_revisions = revisions.groupBy("contract_number").agg(
        F.min("new_anniversary_date").alias("anniversary"),
        F.count("*").cast("int").alias("revisions"),
    )
    # Spark pushes this join below the aggregation only if `revisions` is small enough to broadcast.
    daily_totals = payments.aggregate_daily_totals(
        payments.filter_repayments(transactions)
    ).join(revisions, "contract_number", "left_semi")
    buckets = arrears.build_account_months(
        filter_by_report_dates(activity_log, period.month_end)
    )
    day_offset = F.datediff("payment_day", "anniversary")
    amount = F.col("amount")
    window_end = F.date_add("anniversary", FORGIVENESS_WINDOW_DAYS - 1)
    return (
        first_revisions.join(daily_totals, "contract_number", "left")
        .groupBy(*first_revisions.columns)
        .agg(
            total(
                F.when(day_offset.between(-FORGIVENESS_WINDOW_DAYS, -1), amount)
            ).alias("paid_before"),
            total(
                F.when(day_offset.between(0, FORGIVENESS_WINDOW_DAYS - 1), amount)
            ).alias("paid_after"),
        )
        .withColumn("fully_observed", window_end <= period.month_end)
        .join(buckets.select("contract_number", "bucket"), "contract_number", "left")
    )
