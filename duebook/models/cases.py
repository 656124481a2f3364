"""Examples for each model, with the label (`actual`) and the date it is known (`decided_on`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import at_month_end, next_month_end
from duebook.functions.terms import payment_day
from duebook.models.features import (
    build_account_history,
    amount_in_periods,
    with_features,
)
from duebook.operators import arrears, payments
from duebook.period import GRACE_DAYS

_GOOD_STANDING_BUCKETS = (arrears.CURRENT, arrears.SLIGHTLY_LATE)


def build_delinquency_examples(
    activity_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Label accounts in good standing: 1 if significantly late or lost next month, null if unknown."""
    next_bucket = F.nullif(
        at_month_end("bucket", 1, per="contract_number"), F.lit(arrears.UNKNOWN)
    )
    becomes_delinquent = ~next_bucket.isin(*_GOOD_STANDING_BUCKETS, arrears.PAID_OFF)
    return (
        with_features(build_account_history(activity_log, transactions))
        .withColumn("actual", becomes_delinquent.cast("int"))
        .withColumn("decided_on", next_month_end("report_date"))
        .filter(F.col("bucket").isin(*_GOOD_STANDING_BUCKETS))
    )


def build_grace_payment_examples(
    activity_log: DataFrame, transactions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Label open overdue accounts: 1 if a payment was received in the grace period, else 0."""
    # Safe to broadcast: the size is bounded by the number of report dates times the grace days.
    grace_windows = F.broadcast(
        activity_log.select("report_date")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(grace_days))))
        .select("report_date", F.date_add("report_date", "day").alias("payment_day"))
    )
    paid_in_grace = (
        payments.filter_receipts(transactions)
        .select("contract_number", payment_day().alias("payment_day"))
        .join(grace_windows, "payment_day")
        .select("contract_number", "report_date")
        .distinct()
        .withColumn("actual", F.lit(1))
    )
    return (
        build_account_history(activity_log, transactions)
        .join(paid_in_grace, ["contract_number", "report_date"], "left")
        .transform(with_features)
        .filter(arrears.is_open() & (F.col("days_overdue") > 0))
        .fillna(0, ["actual"])
        .withColumn("decided_on", F.date_add("report_date", grace_days))
    )


def build_next_month_payment_examples(
    activity_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Label open accounts with a positive monthly payment by next month's cash, in instalments."""
    next_month_amount = at_month_end("amount", 1, per="contract_number")
    return (
        build_account_history(activity_log, transactions, months_without_snapshot=True)
        .withColumn("actual", amount_in_periods(next_month_amount))
        .withColumn("decided_on", next_month_end("report_date"))
        .filter(F.col("bucket").isNotNull())
        .transform(with_features)
        .filter(arrears.is_open() & (F.col("monthly_payment") > 0))
    )
