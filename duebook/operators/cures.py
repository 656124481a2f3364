"""Arrears cures in the grace window: the amount owed at month end and when it was repaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import hour_index, periods_started, previous_month_end
from duebook.functions.money import to_cents, to_money, total, integer_divide
from duebook.functions.terms import is_paid_off, payment_day
from duebook.operators import payments
from duebook.operators.arrears import build_account_months
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import GRACE_DAYS, ReportPeriod


def get_arrears_owed(activity_log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the contracts in arrears at month end, with the maximum `owed` across snapshots."""
    periods_due = F.least("ltoperiod", periods_started("created_date", "report_date"))
    owed = to_money((periods_due - F.col("paidperiod")) * F.col("monthly_payment"))
    return (
        filter_by_report_dates(activity_log, period.month_end)
        .dropna(subset=["ltoperiod", "created_date"])
        .filter(~is_paid_off() & (owed > 0))
        .groupBy("contract_number")
        .agg(F.max(owed).alias("owed"))
    )


def compute_cure_progress(receipts: DataFrame, debts: DataFrame) -> DataFrame:
    """Return the amount `paid` and the `cured_at` time (null if uncured) per debt with receipts.

    Hourly totals identify the hour in which a debt is cured, and only that hour's payments are
    sorted. This avoids sorting all the payments of a pooled account in a single task.
    """
    hour_keys = ["contract_number", "hour"]
    amount = F.col("amount")
    owed = F.col("owed")
    paid_before = F.col("paid_before")
    receipts_with_hour = receipts.withColumn("hour", hour_index(F.col("payment_date")))
    hourly_window = Window.partitionBy("contract_number").orderBy("hour")
    cure_hours = (
        receipts_with_hour.groupBy(*hour_keys)
        .agg(total(amount).alias("amount"))
        .join(debts, "contract_number")
        .withColumn("paid_before", F.sum(amount).over(hourly_window) - amount)
        .withColumn(
            "paid", to_money(F.sum(amount).over(Window.partitionBy("contract_number")))
        )
        # For a debt that is never cured, keep the last hour with receipts.
        .filter((paid_before < owed) & (paid_before + amount >= F.least(owed, "paid")))
        .drop("amount")
    )
    running_total_in_hour = F.sum(amount).over(
        Window.partitionBy(*hour_keys).orderBy("payment_date")
    )
    return (
        receipts_with_hour.groupBy(*hour_keys, "payment_date")
        .agg(total(amount).alias("amount"))
        .join(cure_hours, hour_keys)
        .withColumn(
            "covered_at",
            F.when(paid_before + running_total_in_hour >= owed, F.col("payment_date")),
        )
        .groupBy("contract_number", "owed", "paid")
        .agg(F.min("covered_at").alias("cured_at"))
    )


def derive_grace_checks(
    activity_log: DataFrame, transactions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Derive grace checks from the ledger, one per month end and contract with a grace payment.

    Cash received in the grace window is credited as additional periods, together with any partial
    instalment that was paid but not yet credited at month end.
    """
    is_in_grace = F.dayofmonth(payment_day()) <= grace_days
    cumulative_window = Window.partitionBy("contract_number").orderBy("report_date")
    grace_receipts = (
        payments.filter_receipts(transactions)
        .groupBy(
            "contract_number", previous_month_end(payment_day()).alias("report_date")
        )
        .agg(
            F.sum(to_cents("amount")).alias("cash"),
            F.sum(F.when(is_in_grace, to_cents("amount"))).alias("grace_cash"),
            F.max(F.when(is_in_grace, payment_day())).alias("payment_date"),
        )
        .withColumn(
            "cash_before", F.sum("cash").over(cumulative_window) - F.col("cash")
        )
        .filter(F.col("grace_cash").isNotNull())
    )
    paid_periods = F.col("paidperiod")
    instalment_cents = to_cents("monthly_payment")
    # The down payment covers the first period.
    uncredited_cents = F.col("cash_before") - (paid_periods - 1) * instalment_cents
    partial_cents = F.least(
        F.greatest(uncredited_cents, F.lit(0)), instalment_cents - 1
    )
    periods_after_grace = paid_periods + integer_divide(
        partial_cents + F.col("grace_cash"), instalment_cents
    )
    return (
        build_account_months(activity_log)
        .filter((instalment_cents > 0) & (paid_periods <= F.col("ltoperiod")))
        .join(grace_receipts, ["contract_number", "report_date"])
        .select(
            "report_date",
            "contract_number",
            F.least(periods_after_grace, "ltoperiod").cast("int").alias("paidperiod"),
            "payment_date",
        )
    )
