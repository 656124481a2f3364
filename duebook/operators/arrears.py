"""Month-end arrears buckets for each contract, and the transitions between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import at_month_end
from duebook.functions.money import to_money
from duebook.functions.terms import is_lease, is_lost, is_paid_off

PAID_OFF = "paid_off"
LOST = "lost"
UNKNOWN = "unknown"
CURRENT = "current"
SLIGHTLY_LATE = "1-5"
SERIOUSLY_LATE = "over_90"
# Buckets for open contracts, mapped to their inclusive upper bound on days overdue.
_BUCKET_MAX_DAYS = {CURRENT: 0, SLIGHTLY_LATE: 5, "6-30": 30, "31-60": 60, "61-90": 90}

BUCKETS = (PAID_OFF, LOST, UNKNOWN, *_BUCKET_MAX_DAYS, SERIOUSLY_LATE)


def is_open(bucket_col: str = "bucket") -> Column:
    """Return whether the contract is open, meaning neither paid off nor lost."""
    return ~F.col(bucket_col).isin(PAID_OFF, LOST)


def _clip_at_zero(value: Column) -> Column:
    """Replace negative values with zero. Unlike `greatest(value, 0)`, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def build_account_months(activity_log: DataFrame) -> DataFrame:
    """Build one row per contract and report date with `days_overdue`, `bucket` and `outstanding`.

    Conflicting snapshots are resolved column by column. The resolved columns stay in the output,
    and Spark prunes any that the caller does not use.
    """
    days_overdue = _clip_at_zero(-F.col("days_deficit"))
    remaining_periods = _clip_at_zero(F.col("ltoperiod") - F.col("paidperiod"))
    paid_off, lost = F.col("paid_off"), F.col("lost")
    bucket = (
        F.when(paid_off, PAID_OFF).when(lost, LOST).when(days_overdue.isNull(), UNKNOWN)
    )
    for name, max_days in _BUCKET_MAX_DAYS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    outstanding = F.when(paid_off, 0).otherwise(
        remaining_periods * F.col("monthly_payment")
    )
    return (
        activity_log.groupBy("contract_number", "report_date")
        .agg(
            F.min("client_number").alias("client_number"),
            F.min(F.when(is_lease(), F.col("created_date"))).alias("lease_start"),
            F.max("ltoperiod").alias("ltoperiod"),
            F.max("paidperiod").alias("paidperiod"),
            F.max("monthly_payment").alias("monthly_payment"),
            F.min("days_deficit").alias("days_deficit"),
            F.bool_or(is_paid_off()).alias("paid_off"),
            F.bool_or(is_lost()).alias("lost"),
        )
        .withColumns(
            {
                "days_overdue": days_overdue,
                "bucket": bucket.otherwise(SERIOUSLY_LATE),
                "outstanding": to_money(outstanding),
            }
        )
    )


def with_next_bucket(account_months: DataFrame) -> DataFrame:
    """Add `next_bucket`, the bucket at the following month end; null if that month is missing."""
    return account_months.withColumn(
        "next_bucket", at_month_end("bucket", 1, per="contract_number")
    )


def get_bucket_transitions(account_months: DataFrame) -> DataFrame:
    """Return `from_bucket` to `to_bucket` transitions for account months with a following month."""
    return (
        with_next_bucket(account_months)
        .filter(F.col("next_bucket").isNotNull())
        .withColumnsRenamed({"bucket": "from_bucket", "next_bucket": "to_bucket"})
    )
