"""Streaming jobs over account snapshots, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import previous_month_end
from duebook.functions.terms import is_paid_off
from duebook.operators import summaries
from duebook.period import MINOR_DELAY_DAYS, end_of_month_before
from duebook.sources import ACTIVITY_LOG
from duebook.storage import files
from duebook.storage.batches import BATCH_ID_COLUMN, AppendTable, KeyedTable
from duebook.storage.scratch import resolve_output_folder
from duebook.storage.tables import collect_report_dates
from duebook.streaming.dedup import append_unseen
from duebook.streaming.runner import CATCH_UP, Pace, run_stream


def stream_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    view: str | None = None,
) -> DataFrame:
    """Maintain each contract's latest account state, ignoring older snapshots that arrive late."""
    folder = resolve_output_folder(spark, output_dir, "live_accounts")
    stream_df = ACTIVITY_LOG.read_stream(spark, data_dir, pace.files_per_batch)
    states_df = stream_df.select("contract_number", *summaries.ACCOUNT_STATE_COLUMNS)
    path = files.join(folder, "accounts")
    accounts_table = KeyedTable(
        spark, path, states_df.schema, ["contract_number"], view=view
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        accounts_table.merge(
            summaries.latest_states(batch_df), batch_id, summaries.latest_states
        )

    run_stream(states_df, upsert_batch, folder, pace)
    return accounts_table.read()


def stream_arrears_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Emit an alert when a contract that was performing a month ago is significantly late.

    Status observations (performing or late) are deduplicated before they are stored. Each alert is
    emitted exactly once, by the batch in which the second of its two observations arrives.
    """
    folder = resolve_output_folder(spark, output_dir, "live_alerts")
    stream_df = _extract_status_observations(
        ACTIVITY_LOG.read_stream(spark, data_dir, pace.files_per_batch)
    )
    observations_table = AppendTable(
        spark, files.join(folder, "sightings"), stream_df.schema, ["report_date"]
    )
    alerts_table = AppendTable(
        spark,
        files.join(folder, "alerts"),
        _find_new_delinquencies(stream_df, stream_df).schema,
    )

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        append_unseen(observations_table, batch_df, batch_id)
        new_df = observations_table.read_latest()
        existing_df = _filter_adjacent_months(
            observations_table.read(before=batch_id), new_df
        )
        alerts_table.append(
            _find_new_delinquencies(new_df, new_df.union(existing_df)).union(
                _find_new_delinquencies(existing_df, new_df)
            ),
            batch_id,
        )

    run_stream(stream_df, emit_alerts, folder, pace)
    return alerts_table.read().drop(BATCH_ID_COLUMN)


def _extract_status_observations(snapshots_df: DataFrame) -> DataFrame:
    """Flag snapshots as late or not, dropping unknown deficits and late but paid-off contracts."""
    is_late = F.col("days_deficit") < -MINOR_DELAY_DAYS
    return snapshots_df.filter(is_late.isNotNull() & ~(is_late & is_paid_off())).select(
        "contract_number", is_late.alias("is_late"), "report_date"
    )


def _filter_adjacent_months(
    observations_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Keep observations one month before or after any in `reference_df`, pruning other months."""
    report_dates = collect_report_dates(reference_df)
    is_previous_month = F.col("report_date").isin(
        *map(end_of_month_before, report_dates)
    )
    return observations_df.filter(
        is_previous_month | previous_month_end("report_date").isin(*report_dates)
    )


def _find_new_delinquencies(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return late contracts in `later_df` that were performing the month before in `earlier_df`."""
    performing_df = earlier_df.filter(~F.col("is_late")).select(
        "contract_number", F.col("report_date").alias("previous_report_date")
    )
    return (
        later_df.filter("is_late")
        .withColumn("previous_report_date", previous_month_end("report_date"))
        .join(performing_df, performing_df.columns)
        .select("contract_number", "report_date", "previous_report_date")
    )
