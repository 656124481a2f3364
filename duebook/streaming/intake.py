"""Streaming ingestion of payments from raw export lines and from a feed containing duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.functions.terms import payment_day
from duebook.sources import DAILY_TRANSACTIONS, PAYMENT_FILES, payment_lines
from duebook.storage import files
from duebook.storage.batches import AppendTable
from duebook.storage.scratch import cached, resolve_output_folder
from duebook.streaming.dedup import append_unseen
from duebook.streaming.runner import CATCH_UP, Pace, run_stream


def stream_payment_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Route export lines to the payments or quarantine table and return control totals per file."""
    folder = resolve_output_folder(spark, output_dir, "live_ingest")
    parsed_df = payment_lines.parse_lines(
        PAYMENT_FILES.read_stream(spark, data_dir, pace.files_per_batch)
    )
    payments_table = AppendTable(
        spark,
        files.join(folder, "payments"),
        payment_lines.get_accepted_payments(parsed_df).schema,
        ["report_date"],
    )
    quarantine_table = AppendTable(
        spark,
        files.join(folder, "quarantine"),
        payment_lines.get_rejected_lines(parsed_df).schema,
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            payments_table.append(
                payment_lines.get_accepted_payments(batch_df), batch_id
            )
            quarantine_table.append(
                payment_lines.get_rejected_lines(batch_df), batch_id
            )

    run_stream(parsed_df, route_batch, folder, pace)
    return (
        payments_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
            F.count("reject_reason").alias("rejected"),
            total("amount").alias("amount"),
        )
    )


def stream_payment_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate and store ledger rows, and return totals by month and payment classification."""
    folder = resolve_output_folder(spark, output_dir, "live_ledger")
    stream_df = DAILY_TRANSACTIONS.read_stream(spark, data_dir, pace.files_per_batch)
    stream_df = stream_df.withColumn("payment_day", payment_day())
    path = files.join(folder, "payments")
    payments_table = AppendTable(
        spark, path, stream_df.schema, ["report_date"], sort_by=["payment_day"]
    )
    run_stream(stream_df, partial(append_unseen, payments_table), folder, pace)
    return (
        payments_table.read()
        .groupBy("report_date", "payment_classification")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("contract_number").alias("contracts"),
            total("amount").alias("amount"),
        )
    )
