"""Per-contract summaries that can be updated incrementally without rescanning history.

Most are implemented as a pair of functions: one aggregates raw rows into partial summaries, and the
other merges stored or new summaries. A contract has at most one partial summary per date, so every
window partition here is bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.operators import payments
from duebook.period import GRACE_DAYS, PERIOD_DAYS

# A gap longer than one period plus the grace days means the contract has stopped paying.
MAX_PAYMENT_GAP_DAYS = PERIOD_DAYS + GRACE_DAYS

# Order matters: snapshots are compared column by column, and the greatest is treated as the latest.
ACCOUNT_STATE_COLUMNS = (
    "report_date",
    "last_status_update",
    "paidperiod",
    "days_deficit",
    "status",
    "new_active_status",
)


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per contract, from snapshots or previously computed latest states."""
    return (
        states.groupBy("contract_number")
        .agg(F.max(F.struct(*ACCOUNT_STATE_COLUMNS)).alias("state"))
        .select("contract_number", "state.*")
    )


def monthly_payment_summaries(transactions: DataFrame) -> DataFrame:
    """Return one payment summary per contract and booking month."""
    return payments.aggregate_monthly_totals(transactions).select(
        "contract_number",
        "payments",
        "amount",
        F.lit(1).cast("long").alias("months"),
        F.col("report_date").alias("last_report_date"),
        "first_payment_date",
        "last_payment_date",
        F.lit(None).cast("date").alias("previous_payment_date"),
        "report_date",
    )


def combine_payment_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of non-overlapping months into one summary per contract.

    `previous_payment_date` is the last payment date excluding the latest booking month.
    """
    last_report_date = F.col("last_report_date")
    is_latest = last_report_date == F.max(last_report_date).over(
        Window.partitionBy("contract_number")
    )
    previous_payment_date = F.when(is_latest, F.col("previous_payment_date")).otherwise(
        F.col("last_payment_date")
    )
    return (
        summaries.withColumn("paid_before", previous_payment_date)
        .groupBy("contract_number")
        .agg(
            F.sum("payments").alias("payments"),
            total("amount").alias("amount"),
            F.sum("months").alias("months"),
            F.max(last_report_date).alias("last_report_date"),
            F.min("first_payment_date").alias("first_payment_date"),
            F.max("last_payment_date").alias("last_payment_date"),
            F.max("paid_before").alias("previous_payment_date"),
        )
    )


def monthly_status_versions(activity_log: DataFrame) -> DataFrame:
    """Return one status version per contract and report date, from its last updated snapshot."""
    return (
        activity_log.groupBy("contract_number", "report_date")
        .agg(
            F.max(F.struct("last_status_update", "status", "new_active_status")).alias(
                "latest"
            )
        )
        .select(
            "contract_number",
            F.col("report_date").alias("valid_from"),
            "latest.status",
            "latest.new_active_status",
            F.lit(1).cast("long").alias("snapshots"),
            "report_date",
        )
    )


def combine_status_versions(versions: DataFrame) -> DataFrame:
    """Merge a contract's consecutive versions with the same state into SCD Type 2 rows.

    Each row's `valid_to` is the next row's `valid_from`.
    """
    state_columns = ("status", "new_active_status")
    window = Window.partitionBy("contract_number").orderBy("valid_from")
    return (
        versions.withColumn(
            "changes",
            F.struct(*state_columns) != F.lag(F.struct(*state_columns)).over(window),
        )
        .withColumn("version", F.count_if("changes").over(window))
        .groupBy("contract_number", "version", *state_columns)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("snapshots").alias("snapshots"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .select(
            "contract_number", "valid_from", "valid_to", *state_columns, "snapshots"
        )
    )


def build_daily_spells(transactions: DataFrame) -> DataFrame:
    """Build a one-day payment spell (a date interval) for each contract and day with receipts."""
    return payments.aggregate_daily_totals(
        payments.filter_receipts(transactions)
    ).select(
        "contract_number",
        F.col("payment_day").alias("first_day"),
        F.col("payment_day").alias("last_day"),
        "payments",
        "amount",
    )


def combine_spells(spells: DataFrame) -> DataFrame:
    """Merge each contract's spells that overlap or are at most `MAX_PAYMENT_GAP_DAYS` apart."""
    window = Window.partitionBy("contract_number").orderBy("first_day")
    previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "resumes", F.datediff("first_day", previous_end) > MAX_PAYMENT_GAP_DAYS
        )
        .withColumn("spell", F.count_if("resumes").over(window))
        .groupBy("contract_number", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("payments").alias("payments"),
            total("amount").alias("amount"),
        )
        .drop("spell")
    )
