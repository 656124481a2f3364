"""Historical ageing reports, built from the best available grace checks for each month."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import cures, grace
from duebook.operators.base_table import base_history
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import ReportPeriod
from duebook.sources import DEFAULTERS_CHECK, DEFAULTERS_CHECK_ARCHIVE, Book
from duebook.storage.tables import collect_report_dates

# Values of `check_source`, which records the origin of a month's grace checks.
CAPTURED, FROM_LEDGER = "captured", "ledger"


def ageing_by_month(
    spark: SparkSession,
    data_dir: str,
    latest_period: ReportPeriod,
    months: Collection[date] | None = None,
    base_df: DataFrame | None = None,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Build the ageing report for `months` (default: all), with `report_date` and `check_source`.

    Grace checks come from `defaulters_check` for `latest_period` and from the archive, if present,
    for the other months it covers. Checks for any remaining months are derived from the ledger.
    `base_df` is an optional precomputed base table for `months`.

    By default, rows are shuffled for writing partitioned by month. Callers that only aggregate can
    set `in_place` to keep the existing partitioning; only skewed contracts are then redistributed.
    """
    book = Book.read(spark, data_dir)
    checks_df = DEFAULTERS_CHECK.read(spark, data_dir)
    checks_df = checks_df.withColumn("report_date", F.lit(latest_period.month_end))
    captured_months = {latest_period.month_end}
    if DEFAULTERS_CHECK_ARCHIVE.exists(spark, data_dir):
        archive_df = DEFAULTERS_CHECK_ARCHIVE.read(spark, data_dir)
        checks_df = checks_df.unionByName(
            archive_df.filter(F.col("report_date") != latest_period.month_end)
        )
        captured_months.update(collect_report_dates(archive_df))
    # Derived checks are unique per contract and month, so only captured checks can cause skew.
    captured_checks_df = checks_df
    is_captured = F.col("report_date").isin(*captured_months)
    if months is None or not captured_months.issuperset(months):
        derived_checks_df = cures.derive_grace_checks(
            book.activity_log, book.daily_transactions, latest_period.grace_days
        )
        checks_df = checks_df.unionByName(derived_checks_df.filter(~is_captured))

    snapshots_df = (
        book.activity_log
        if months is None
        else filter_by_report_dates(book.activity_log, *months)
    )
    base_df = base_history(book, months) if base_df is None else base_df
    check_source = F.when(is_captured, CAPTURED).otherwise(FROM_LEDGER)
    is_skewed = (
        grace.is_skewed_contract(captured_checks_df, snapshots_df) if in_place else None
    )
    history_df = grace.ageing_history(
        base_df, checks_df, snapshots_df, latest_period.grace_days, is_skewed
    )
    return history_df.withColumn("check_source", check_source)
