"""Jobs that revise a stored month to reflect late-arriving payments."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import grace, restatement
from duebook.operators.base_table import build_base_table
from duebook.operators.payments import prune_book_ledger
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.sources import DEFAULTERS_CHECK, Book
from duebook.storage import files
from duebook.storage.batches import KeyedTable
from duebook.storage.scratch import materialise, resolve_output_folder
from duebook.storage.tables import store

# The live table's first batch is the month-end report, before any grace days are applied.
_PROVISIONAL_DAY = 0


def ageing_grace_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
    through: date | None = None,
    view: str | None = None,
) -> DataFrame:
    """Publish a provisional report to `live_ageing`, then upsert changes for each grace day.

    Each run first corrects contracts whose checks have changed for days already applied, for
    example because of a late-arriving check. It then applies the remaining days up to `through`
    (all by default). Each day upserts only the contracts checked on that day.
    """
    book = Book.read(spark, data_dir)
    checks = DEFAULTERS_CHECK.read(spark, data_dir)
    provisional = grace.build_ageing_report(
        build_base_table(book, period), checks.limit(0), book.activity_log, period
    ).withColumns(
        {"provisional_status": F.col("final_collection_status"), "updates": F.lit(0)}
    )
    path = resolve_output_folder(spark, output_dir, "live_ageing", period.folder_name)
    report_table = KeyedTable(
        spark, path, provisional.schema, ["contract_number"], view=view
    )
    report_table.upsert(provisional, _PROVISIONAL_DAY)
    regrade = partial(
        _regrade_contracts, report_table.read(as_of=_PROVISIONAL_DAY), checks, period
    )

    def get_day_metadata_path(batch_id: int) -> str:
        return files.join(path, "_days", f"{batch_id}.json")

    def upsert_day(df: DataFrame, day: int) -> None:
        batch_id = report_table.last_batch() + 1
        files.write_json_metadata(spark, get_day_metadata_path(batch_id), day)
        report_table.upsert(df, batch_id)

    if last_applied_day := files.read_json_metadata(
        spark, get_day_metadata_path(report_table.last_batch()), 0
    ):
        changed_df = materialise(
            _find_changed_contracts(report_table.read(), regrade(last_applied_day))
        )
        if not changed_df.isEmpty():
            upsert_day(regrade(last_applied_day, changed_df), last_applied_day)
    for day in range(last_applied_day + 1, period.grace_days + 1):
        if through is None or period.month_end + timedelta(day) <= through:
            upsert_day(regrade(day, checks.filter(_capture_day(period) == day)), day)
    return report_table.read().select(
        "contract_number",
        "paidperiod_ii",
        "payment_date_ii",
        "final_collection_interval",
        "final_collection_status",
        "own_status",
        "provisional_status",
        "updates",
    )


def _capture_day(period: ReportPeriod) -> Column:
    """Return a check's grace day, clamped to the grace window. Null dates map to the last day."""
    day_offset = F.least(
        F.datediff("payment_date", F.lit(period.month_end)), F.lit(period.grace_days)
    )
    return F.greatest(day_offset, F.lit(1))


def _regrade_contracts(
    provisional: DataFrame,
    checks: DataFrame,
    period: ReportPeriod,
    day: int,
    contracts: DataFrame | None = None,
) -> DataFrame:
    """Recompute the report rows for `contracts` (all by default) as of grace day `day`."""
    if contracts is not None:
        contract_keys_df = contracts.select("contract_number").distinct()
        provisional = provisional.join(contract_keys_df, "contract_number", "left_semi")
    checks_to_date_df = checks.filter(_capture_day(period) <= day)
    update_count = F.count_distinct(_capture_day(period)).cast("int").alias("updates")
    update_counts_df = checks_to_date_df.groupBy("contract_number").agg(update_count)
    joined_df = provisional.drop("updates").join(
        update_counts_df, "contract_number", "left"
    )
    credited_df = grace.credit_grace_payments(
        joined_df.fillna(0, ["updates"]), checks_to_date_df
    )
    return grace.with_outcome(credited_df, period.grace_end)


def _find_changed_contracts(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return contracts whose rows differ in check-derived columns or in number of occurrences."""
    compare_cols = (
        "contract_number",
        "paidperiod",
        "paidperiod_ii",
        "payment_date_ii",
        "updates",
    )
    return (
        stored_df.select(*compare_cols, F.lit(1).alias("surplus"))
        .union(expected_df.select(*compare_cols, F.lit(-1)))
        .groupBy(*compare_cols)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .select("contract_number")
    )


def late_payment_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Reassign late-booked payments to the month they were paid in and return changed contracts.

    The month's original base table is written to `as_booked`. Only contracts with a late booking
    are recomputed, and their rows are merged with the unaffected rows to produce the `restated`
    table. The ledger is not modified.
    """
    output_path = resolve_output_folder(
        spark, output_dir, "restatement", str(period.month_end)
    )
    book = prune_book_ledger(Book.read(spark, data_dir), period)
    as_booked_df = store(
        build_base_table(book, period), files.join(output_path, "as_booked")
    )
    affected_df = materialise(
        restatement.find_affected_contracts(book.daily_transactions, period)
    )
    corrected_book = restatement.restate_late_bookings(
        restatement.filter_book_to_contracts(book, affected_df)
    )
    unaffected_df = as_booked_df.join(affected_df, "contract_number", "left_anti")
    merged_df = unaffected_df.unionByName(build_base_table(corrected_book, period))
    restated_df = store(merged_df, files.join(output_path, "restated"))
    return restatement.diff_base_tables(
        *(
            df.join(affected_df, "contract_number", "left_semi")
            for df in (as_booked_df, restated_df)
        )
    )
