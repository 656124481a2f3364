"""Ingestion jobs that load and validate the source tables and parse the payment exports."""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.joins import union_all
from duebook.functions.money import coalesce_zero, total
from duebook.operators import balances, validation
from duebook.operators.copies import except_all_skewed
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.session import temporary_settings
from duebook.sources import (
    ACTIVITY_LOG,
    DAILY_TRANSACTIONS,
    PAYMENT_FILES,
    REPORT_SOURCES,
    SourceTable,
    payment_lines,
)
from duebook.sources.payment_lines import LEDGER_COLUMNS
from duebook.sources.schemas import validate_report_schemas
from duebook.storage import files, tables
from duebook.storage.batches import BATCH_ID_COLUMN, AppendTable
from duebook.storage.scratch import cached, materialise, resolve_output_folder

_LOAD_METRICS = ("rows_read", "rows_loaded", "rows_quarantined", "contracts")


def source_tables_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Load the report sources into typed tables and return row counts for reconciliation.

    The output in `sources/loaded` is itself a valid data directory, with large tables partitioned
    by month. Rows with a null contract number go to `sources/quarantine`. Only the partitions for
    `months` are overwritten, which defaults to the months present in the input.
    """
    validate_report_schemas(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "sources")
    source_dfs = {table: table.read(spark, data_dir) for table in REPORT_SOURCES}
    source_counts_df = tables.collected(
        union_all(
            _count_source_rows(table, source_dfs[table], months) for table in source_dfs
        )
    )

    @inheritable_thread_target(spark)
    def load_table(table: SourceTable) -> DataFrame:
        table_counts_df = source_counts_df.filter(F.col("table_name") == table.name)
        return _load_source(
            table, source_dfs[table], table_counts_df, output_path, months
        )

    with temporary_settings(spark, tables.AGGREGATE_PUSHDOWN_SETTINGS):
        # The tables are independent; load them concurrently so large ones don't block small ones.
        with ThreadPoolExecutor(len(REPORT_SOURCES)) as pool:
            load_counts_df = union_all(pool.map(load_table, REPORT_SOURCES))
        metrics = (coalesce_zero(F.sum(name)).alias(name) for name in _LOAD_METRICS)
        return tables.collected(
            load_counts_df.groupBy("table_name", "report_date").agg(*metrics)
        )


def _reconciliation_key(table: SourceTable) -> list[Column]:
    month = F.col("report_date") if table.is_monthly else F.lit(None).cast("date")
    return [F.lit(table.name).alias("table_name"), month.alias("report_date")]


def _count_source_rows(
    table: SourceTable, rows: DataFrame, months: Collection[date] | None
) -> DataFrame:
    """Count a source's rows and distinct contracts per month, and flag null contract numbers."""
    if table.is_monthly and months is not None:
        rows = filter_by_report_dates(rows, *months)
    contract_col = F.col(table.contract_column)
    counts_df = rows.groupBy(["report_date"] if table.is_monthly else []).agg(
        F.count("*").alias("rows_read"),
        F.count_distinct(contract_col).alias("contracts"),
        F.bool_or(contract_col.isNull()).alias("has_strays"),
    )
    return counts_df.select(
        *_reconciliation_key(table), "rows_read", "contracts", "has_strays"
    )


def _load_source(
    table: SourceTable,
    rows: DataFrame,
    metrics_df: DataFrame,
    output_path: str,
    months: Collection[date] | None,
) -> DataFrame:
    """Write a source's valid and quarantined rows, and append their counts to `metrics_df`."""
    if table.is_monthly:
        months = tables.collect_report_dates(metrics_df) if months is None else months
        rows = filter_by_report_dates(rows, *months)
        metrics_df = filter_by_report_dates(metrics_df, *months)

    def write_table(df: DataFrame, subdir: str) -> DataFrame:
        path = table.path(files.join(output_path, subdir))
        if table.is_monthly:
            return tables.store_months(df, path, months)
        return tables.store(df, path)

    contract_col = F.col(table.contract_column)
    # Skip the scan if there are no invalid rows, but still overwrite any previous quarantine.
    invalid_df = (
        rows.limit(0)
        if metrics_df.filter("has_strays").isEmpty()
        else rows.filter(contract_col.isNull())
    )
    outputs_by_metric = {
        "rows_loaded": write_table(rows.filter(contract_col.isNotNull()), "loaded"),
        "rows_quarantined": write_table(invalid_df, "quarantine"),
    }
    for metric, output_df in outputs_by_metric.items():
        counts_df = output_df.groupBy(
            ["report_date"] if table.is_monthly else []
        ).count()
        counts_df = counts_df.select(
            *_reconciliation_key(table), F.col("count").alias(metric)
        )
        metrics_df = metrics_df.unionByName(counts_df, allowMissingColumns=True)
    return metrics_df


def source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the sources and return the failing row count per check.

    The checks flag rows that would be dropped from the report or distort it. Failing rows are
    written to `validation_failures`.
    """
    source_dfs = {table: table.read(spark, data_dir) for table in REPORT_SOURCES}
    path = resolve_output_folder(spark, output_dir, "validation_failures")
    return validation.summarise_checks(
        source_dfs, tables.store(validation.find_failing_rows(source_dfs), path)
    )


def payment_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the payment exports into typed payments and quarantine malformed lines.

    Payments are written to `ingest/payments`, partitioned by month, and rejected lines to
    `ingest/quarantine`.
    """
    output_path = resolve_output_folder(spark, output_dir, "ingest")
    with cached(
        payment_lines.parse_lines(PAYMENT_FILES.read(spark, data_dir))
    ) as parsed_df:
        payments_df = tables.store(
            payment_lines.get_accepted_payments(parsed_df),
            files.join(output_path, "payments"),
            ["report_date"],
        )
        quarantine_df = tables.store(
            payment_lines.get_rejected_lines(parsed_df),
            files.join(output_path, "quarantine"),
        )
    lines_df = payments_df.unionByName(quarantine_df, allowMissingColumns=True)
    return lines_df.select("line_id", *LEDGER_COLUMNS, "reject_reason")


def payment_file_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new exported payments into `merged_payments` and return row counts by month.

    The table is initialised as a copy of the ledger. Payments have no unique id, so the rows to
    insert are the multiset difference (EXCEPT ALL) of the exports and the table. Each batch is
    committed atomically, so restarts are safe. Writes are append-only and never rewrite a file.
    """
    ledger_df = DAILY_TRANSACTIONS.read(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, "merged_payments")
    merged_table = AppendTable(spark, path, ledger_df.schema, ["report_date"])
    if merged_table.last_batch() is None:
        merged_table.append(ledger_df, 0)
    existing_df = merged_table.read()
    batch_id = merged_table.last_batch() + 1

    lines_df = payment_lines.parse_lines(PAYMENT_FILES.read(spark, data_dir))
    incoming_df = materialise(
        payment_lines.get_accepted_payments(lines_df).select(*LEDGER_COLUMNS)
    )
    pruned_existing_df = filter_by_report_dates(
        existing_df, *tables.collect_report_dates(incoming_df)
    )
    merged_table.append(except_all_skewed(incoming_df, pruned_existing_df), batch_id)

    batch_col = F.col(BATCH_ID_COLUMN)
    inserted_count = F.count_if(batch_col == batch_id)
    return (
        merged_table.read()
        .unionByName(incoming_df.select("report_date"), allowMissingColumns=True)
        .groupBy("report_date")
        .agg(
            F.count_if(batch_col < batch_id).alias("rows_before"),
            inserted_count.alias("rows_inserted"),
            (F.count_if(batch_col.isNull()) - inserted_count).alias("rows_skipped"),
            F.count(batch_col).alias("rows_after"),
            total("amount").alias("amount_after"),
        )
    )


def open_month_standing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Report which contracts are catching up or falling behind in the open month.

    The open month follows the report month and has no snapshot yet. Exports are ingested with
    `payment_file_ingest` and combined with the ledger as in `payment_file_merge`, but without
    copying or modifying the ledger.
    """
    ledger_df = DAILY_TRANSACTIONS.read(spark, data_dir)
    lines_df = payment_file_ingest(spark, data_dir, output_dir)
    incoming_df = lines_df.filter(F.col("reject_reason").isNull()).select(
        *LEDGER_COLUMNS
    )
    new_payments_df = except_all_skewed(
        incoming_df,
        filter_by_report_dates(ledger_df, *tables.collect_report_dates(incoming_df)),
    )
    return balances.compute_open_month_balances(
        ACTIVITY_LOG.read(spark, data_dir),
        ledger_df.unionByName(new_payments_df),
        period,
    )
