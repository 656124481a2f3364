"""Jobs that incrementally update contract-level tables, reading only new or changed months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.running_history import IncrementalHistory
from duebook.operators import summaries
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import ACTIVITY_LOG, DAILY_TRANSACTIONS
from duebook.storage.scratch import resolve_output_folder


def payment_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
    through: date | None = None,
    view: str | None = None,
) -> DataFrame:
    """Upsert each contract's totals and payment dates into `payment_summary`.

    Months that arrive out of order, are still receiving bookings or have been reloaded are picked
    up by the next run. Months after `through` are deferred to a later run.
    """
    path = resolve_output_folder(spark, output_dir, "payment_summary")
    transforms = (
        summaries.monthly_payment_summaries,
        summaries.combine_payment_summaries,
    )
    history = IncrementalHistory(
        spark, DAILY_TRANSACTIONS, data_dir, path, *transforms, view
    )
    return _refresh_history(history, period, through)


def contract_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
    through: date | None = None,
    view: str | None = None,
) -> DataFrame:
    """Merge new snapshots into `status_history`, an SCD Type 2 table of contract statuses.

    A status change closes the contract's current version and opens a new one. A late-arriving
    snapshot for any month splits or merges the adjacent versions.
    """
    path = resolve_output_folder(spark, output_dir, "status_history")
    transforms = (summaries.monthly_status_versions, summaries.combine_status_versions)
    history = IncrementalHistory(spark, ACTIVITY_LOG, data_dir, path, *transforms, view)
    return _refresh_history(history, period, through)


def _refresh_history(
    history: IncrementalHistory, period: ReportPeriod, through: date | None
) -> DataFrame:
    months = history.take_in(through or date.max)
    # Write closed months as a separate batch, to use as a checkpoint when a recent month changes.
    history.combined(months, period.previous_month_end)
    return history.make_current(months)
