"""Jobs that write the base table and publish the ageing report."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.jobs.running_history import IncrementalHistory
from duebook.operators import grace, payments
from duebook.operators.base_table import base_history, build_base_table
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import DEFAULT_PERIOD, DEFAULT_RUN_DATE, ReportPeriod
from duebook.plans.history import ageing_by_month
from duebook.plans.monthly import ageing_spool
from duebook.sources import (
    ACTIVITY_LOG,
    DAILY_TRANSACTIONS,
    DEFAULTERS_CHECK,
    Book,
    SourceError,
    spreadsheet,
)
from duebook.sources.schemas import validate_report_schemas
from duebook.storage import files
from duebook.storage.named import parse_database_name, overwrite_month_partition
from duebook.storage.scratch import resolve_output_folder
from duebook.storage.tables import (
    collect_report_dates,
    store,
    store_months,
    materialise_once,
)


def month_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Validate the inputs, publish the month before `run_date` and return its control totals.

    Overwrites the month's partition of the `ageing` table. Nothing is written if a source file has
    an invalid schema or a snapshot is missing, since either would silently corrupt the report.
    `data_dir` and `output_dir` may each be a `catalog:<database>`. When both are directories, each
    contract's latest repayment is stored in `payment_history`, so that later runs read only new
    and changed months.
    """
    period = ReportPeriod.for_run_date(run_date)
    is_incremental = (
        output_dir is not None
        and not parse_database_name(data_dir)
        and not parse_database_name(output_dir)
    )
    history_path = files.join(output_dir, "payment_history") if is_incremental else None
    book = _load_validated_book(spark, data_dir, period, history_path)
    checks_df = DEFAULTERS_CHECK.read(spark, data_dir)
    report_df = grace.build_ageing_report(
        build_base_table(book, period), checks_df, book.activity_log, period
    )
    if database := parse_database_name(output_dir):
        published_df = overwrite_month_partition(
            report_df, f"{database}.ageing", period.month_end
        )
    else:
        dated_df = report_df.withColumn("report_date", F.lit(period.month_end))
        path = resolve_output_folder(spark, output_dir, "ageing")
        published_df = store_months(dated_df, path, [period.month_end])
    return published_df.groupBy(
        "final_collection_status", "own_status", "report_date"
    ).agg(
        F.lit(period.previous_month_end).alias("previous_report_date"),
        F.lit(period.grace_end).alias("grace_end"),
        F.count("*").alias("row_count"),
        F.count_distinct("contract_number").alias("contracts"),
        total("total_charged_amount").alias("collected"),
        total("total_incentive_collection").alias("incentive"),
    )


def _load_validated_book(
    spark: SparkSession, data_dir: str, period: ReportPeriod, history: str | None
) -> Book:
    """Validate and load the book, reusing state from earlier runs in the `history` directory."""
    cache_path = history and files.join(history, "_checked_folders.json")
    previously_validated = (
        set(files.read_json_metadata(spark, cache_path, [])) if cache_path else set()
    )
    validated_folders = validate_report_schemas(spark, data_dir, previously_validated)
    book = Book.read(spark, data_dir)
    _require_snapshots(book.activity_log, period)
    if history is None:
        return book
    files.write_json_metadata(spark, cache_path, validated_folders)
    transforms = (payments.monthly_latest_repayments, payments.latest_repayments)
    repayment_history = IncrementalHistory(
        spark, DAILY_TRANSACTIONS, data_dir, history, *transforms
    )
    months = repayment_history.take_in(period.month_end, keep_absent=False)
    return payments.prune_book_ledger(
        book, period, repayment_history.combined(months, period.previous_month_end)
    )


def _require_snapshots(activity_log: DataFrame, period: ReportPeriod) -> None:
    required_dates = (period.previous_month_end, period.month_end)
    available_dates = collect_report_dates(
        filter_by_report_dates(activity_log, *required_dates)
    )
    if missing := [str(day) for day in required_dates if day not in available_dates]:
        raise SourceError(
            f"{ACTIVITY_LOG.name} has no snapshot of {' or '.join(missing)}"
        )


def incentive_base_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Write each lease's amounts due and paid for the month to the `incentive_base` table."""
    base_df = build_base_table(Book.read(spark, data_dir), period)
    return store(base_df, resolve_output_folder(spark, output_dir, "incentive_base"))


def incentive_base_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Backfill `base_history` with the base table for every past month.

    If `months` is given, only those partitions are rebuilt and the rest are left unchanged.
    """
    book = Book.read(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, "base_history")
    # Rebalance to avoid small files: every task holds all months and would write a file for each.
    history_df = base_history(book, months).hint("rebalance", "report_date")
    return _write_history(history_df, path, book, months)


def ageing_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Backfill `ageing_history` with the ageing report for every past month, or only `months`.

    `check_source` records the origin of each month's grace checks: `captured` for the latest
    `period` and archived months, or `ledger` for other months, where they are derived from it.
    """
    history_df = ageing_by_month(spark, data_dir, period, months)
    path = resolve_output_folder(spark, output_dir, "ageing_history")
    return _write_history(history_df, path, Book.read(spark, data_dir), months)


def _write_history(
    history: DataFrame, path: str, book: Book, months: Collection[date] | None
) -> DataFrame:
    if months is None:
        months = collect_report_dates(book.activity_log)
    return store_months(history, path, months)


def ageing_spool_staged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Build the ageing report in five materialised stages, using the strict grace payment rule.

    Each stage reads the previous stage's output from storage, and an interrupted run resumes after
    the last completed stage. Completed stages are never recomputed, so use a new `output_dir` to
    rerun on corrected inputs.
    """
    staging_path = resolve_output_folder(
        spark, output_dir, "staged", period.folder_name
    )
    book = Book.read(spark, data_dir)
    checks_df = DEFAULTERS_CHECK.read(spark, data_dir)

    def materialise_stage(name: str, df: DataFrame) -> DataFrame:
        return materialise_once(df, files.join(staging_path, name))

    base_df = materialise_stage("base", build_base_table(book, period))
    credited_df = materialise_stage(
        "grace",
        grace.credit_grace_payments(base_df, checks_df, grace.strictly_carried_periods),
    )
    # Parquet cannot be updated in place, so write a second version of the log with the status.
    log_df = materialise_stage(
        "repayment_log/ungraded",
        grace.with_final_interval(credited_df, period.grace_end),
    )
    log_df = materialise_stage("repayment_log/graded", grace.with_final_status(log_df))
    enriched_df = grace.with_account_status(log_df, book.activity_log, period)
    return materialise_stage("ageing", grace.with_ownership(enriched_df))


def ageing_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Export the ageing report to `ageing_csv`, split into files that each fit in one worksheet."""
    report_df = ageing_spool(spark, data_dir, period)
    output_path = resolve_output_folder(spark, output_dir, "ageing_csv")
    spreadsheet.write_csv(report_df, output_path)
    return spreadsheet.read_csv(spark, output_path, report_df.schema)
