"""Streaming repayment jobs: contract rollups, agent collections, grace cures and payment spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import cash_flow, cures, payments, summaries
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import ACTIVITY_LOG, CONTRACT_BASE, DAILY_TRANSACTIONS
from duebook.storage import files
from duebook.storage.batches import AppendTable, KeyedTable
from duebook.storage.scratch import resolve_output_folder
from duebook.storage.tables import build_pushdown_filter, materialise_once
from duebook.streaming.runner import CATCH_UP, Pace, run_aggregation, run_stream


def stream_payment_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
    view: str | None = None,
) -> DataFrame:
    """Incrementally update the report month's payment rollup. State is one small row per contract."""
    stream_dir = resolve_output_folder(
        spark, output_dir, "live_rollup", str(period.month_end)
    )
    transactions = DAILY_TRANSACTIONS.read_stream(spark, data_dir, pace.files_per_batch)
    contract_base = CONTRACT_BASE.read(spark, data_dir)
    totals_df = payments.aggregate_payments(transactions, period)
    key_columns = ["contract_number", "created_date"]
    rollup_table = KeyedTable(
        spark,
        files.join(stream_dir, "rollup"),
        totals_df.schema,
        key_columns,
        view=view,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        contracts_df = _lookup_register_entries(batch_df, contract_base)
        rollup_table.upsert(
            payments.filter_to_incentive_leases(batch_df, contracts_df, period),
            batch_id,
        )

    run_aggregation(totals_df, upsert_batch, stream_dir, pace)
    return rollup_table.read()


def stream_agent_daily_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    view: str | None = None,
) -> DataFrame:
    """Incrementally update daily collections per agent; late payments update their payment day."""
    stream_dir = resolve_output_folder(spark, output_dir, "live_agent_days")
    transactions = DAILY_TRANSACTIONS.read_stream(spark, data_dir, pace.files_per_batch)
    contract_base = CONTRACT_BASE.read(spark, data_dir)
    collections_table = KeyedTable(
        spark,
        files.join(stream_dir, "days"),
        cash_flow.aggregate_agent_daily_collections(transactions, contract_base).schema,
        # Lead the key with the day so that recent days are clustered in the data files.
        ["payment_day", "current_agent_id"],
        view=view,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = cash_flow.aggregate_agent_daily_collections(
            batch_df, _lookup_register_entries(batch_df, contract_base)
        )
        collections_table.merge(updates_df, batch_id, cash_flow.combine_agent_days)

    run_stream(transactions, merge_batch, stream_dir, pace)
    return collections_table.read()


def stream_grace_cures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
    view: str | None = None,
) -> DataFrame:
    """Track grace-window payments and the cure time of each contract in arrears.

    Arrears are materialised once, when the stream first starts. Payment history is retained because
    a late-arriving payment can move the cure time earlier.
    """
    stream_dir = resolve_output_folder(
        spark, output_dir, "live_cures", period.folder_name
    )
    transactions = DAILY_TRANSACTIONS.read_stream(spark, data_dir, pace.files_per_batch)
    arrears_df = cures.get_arrears_owed(ACTIVITY_LOG.read(spark, data_dir), period)
    arrears_snapshot = materialise_once(arrears_df, files.join(stream_dir, "debts"))
    grace_payments = payments.filter_grace_window_payments(
        payments.filter_receipts(transactions), period
    ).select("contract_number", "payment_date", "amount")
    payments_table = AppendTable(
        spark, files.join(stream_dir, "payments"), grace_payments.schema
    )
    schema = cures.compute_cure_progress(payments_table.read(), arrears_snapshot).schema
    path = files.join(stream_dir, "cures")
    progress_table = KeyedTable(spark, path, schema, ["contract_number"], view=view)

    def update_cure_progress(batch_df: DataFrame, batch_id: int) -> None:
        payments_table.append(batch_df, batch_id)
        history_df = payments_table.read()
        updated_contracts = (
            payments_table.read_latest().select("contract_number").distinct()
        )
        progress_table.upsert(
            cures.compute_cure_progress(
                history_df, arrears_snapshot.join(updated_contracts, "contract_number")
            ),
            batch_id,
        )

    run_stream(grace_payments, update_cure_progress, stream_dir, pace)
    return progress_table.read()


def stream_payment_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
    pace: Pace = CATCH_UP,
    view: str | None = None,
) -> DataFrame:
    """Sessionise each contract's payments into spells and flag those lapsed by the grace end date.

    A late-arriving payment may extend an existing spell or merge two spells.
    """
    stream_dir = resolve_output_folder(spark, output_dir, "live_spells")
    transactions = DAILY_TRANSACTIONS.read_stream(spark, data_dir, pace.files_per_batch)
    schema = summaries.build_daily_spells(transactions).schema
    spells_table = KeyedTable(
        spark, files.join(stream_dir, "spells"), schema, ["contract_number"], view=view
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spells_table.merge(
            summaries.build_daily_spells(batch_df), batch_id, summaries.combine_spells
        )

    run_stream(transactions, merge_batch, stream_dir, pace)
    gap_days = F.datediff(F.lit(period.grace_end), "last_day")
    return spells_table.read().withColumn(
        "lapsed", gap_days > summaries.MAX_PAYMENT_GAP_DAYS
    )


def _lookup_register_entries(
    batch_df: DataFrame, contract_base: DataFrame
) -> DataFrame:
    """Prune the contract register for a batch, pushing down its contract numbers if it is small."""
    return contract_base.filter(
        build_pushdown_filter(batch_df.select("contract_number").distinct())
    )
