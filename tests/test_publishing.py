"""Test monthly publishing: input validation, reruns, failure recovery and partition isolation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duebook.jobs import loading, publishing
from duebook.plans.cash import ledger_grace_checks
from duebook.plans.monthly import ageing_spool
from duebook.sources import ACTIVITY_LOG, DEFAULTERS_CHECK_ARCHIVE, SourceError
from tests.books import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_payment,
    make_snapshot,
    write_book,
)
from tests.compare import assert_matches_sql, list_stored_files
from tests.stops import stopped_at_write


@pytest.mark.parametrize(("present", "missing"), [(MARCH, FEBRUARY), (FEBRUARY, MARCH)])
def test_month_close_requires_both_snapshots(spark, tmp_path, present, missing):
    data_dir = write_book(tmp_path / "in", activity_log=[make_snapshot(1, present)])
    with pytest.raises(SourceError, match=f"no snapshot of {missing}$"):
        publishing.month_close(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_month_close_fails_on_schema_mismatch(spark, tmp_path):
    data_dir = write_book(tmp_path / "in")
    invalid_checks = pa.table({"contract_number": ["1"], "payment_date": [MARCH]})
    pq.write_table(
        invalid_checks, tmp_path / "in" / "defaulters_check.parquet" / "0.parquet"
    )
    with pytest.raises(
        SourceError, match="contract_number .* is string; .*paidperiod .* missing"
    ):
        publishing.month_close(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "by_month", "column", "fault"),
    [
        (publishing.month_close, False, "amount", "missing"),
        (publishing.month_close, True, "payment_date", "missing"),
        (publishing.month_close, True, "amount", "double"),
        (loading.source_tables_load, True, "amount", "missing"),
        (loading.source_tables_load, False, "report_date", "missing"),
        (loading.source_tables_load, False, "payment_classification", "missing"),
        (loading.source_tables_load, False, "contract_number", "double"),
    ],
)
def test_schema_error_names_only_the_invalid_file(
    spark, tmp_path, job, by_month, column, fault
):
    data_dir = write_book(tmp_path / "in")
    table_dir = tmp_path / "in" / "daily_transactions.parquet"
    write_book(tmp_path / "good", daily_transactions=[make_payment(1, "2025-03-01")])
    valid_table = pq.read_table(tmp_path / "good" / table_dir.name).drop_columns(
        ["report_date"] * by_month
    )
    invalid_table = valid_table.drop_columns(column)
    if fault != "missing":
        invalid_table = invalid_table.append_column(
            column, valid_table[column].cast(fault)
        )
    (table_dir / "0.parquet").unlink()
    for month, name, table in (
        (JANUARY, "a", valid_table),
        (FEBRUARY, "bad", invalid_table),
        (MARCH, "c", valid_table),
    ):
        target_dir = table_dir / f"report_date={month}" if by_month else table_dir
        target_dir.mkdir(exist_ok=True)
        pq.write_table(table, target_dir / f"{name}.parquet")

    with pytest.raises(
        SourceError, match=f"^[^;]*{column} in .*/bad.parquet .* is {fault}$"
    ):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_staged_run_resumes_after_last_completed_stage(spark, odd_dir, tmp_path):
    # Each attempt completes one more stage, then fails while writing the next.
    for failing_write in (1, 2, 2, 2, 2):
        with stopped_at_write(failing_write, finished=False):
            publishing.ageing_spool_staged(spark, odd_dir, str(tmp_path))

    report_df = publishing.ageing_spool_staged(spark, odd_dir, str(tmp_path))

    assert_matches_sql(report_df, "ageing_spool_staged", odd_dir)
    stage_dirs = [marker.parent for marker in tmp_path.rglob("_SUCCESS")]
    column_counts = {
        stage_dir.name: pq.read_table(stage_dir).num_columns for stage_dir in stage_dirs
    }
    assert column_counts == {
        "base": 41,
        "grace": 43,
        "ungraded": 45,
        "graded": 46,
        "ageing": 48,
    }


def test_backfill_overwrites_only_requested_partition(spark, odd_dir, tmp_path):
    columns = publishing.incentive_base_backfill(spark, odd_dir, str(tmp_path)).columns
    files_before = list_stored_files(tmp_path)

    publishing.incentive_base_backfill(spark, odd_dir, str(tmp_path), months=[FEBRUARY])

    rewritten_partitions = {
        file.parent.name for file in list_stored_files(tmp_path) ^ files_before
    }
    assert rewritten_partitions == {f"report_date={FEBRUARY}"}
    history_df = spark.read.parquet(str(tmp_path / "base_history")).select(columns)
    assert_matches_sql(history_df, "incentive_base_backfill", odd_dir)


def test_ledger_grace_checks_mostly_match_archived_checks(spark, sample_dir):
    join_keys = ["report_date", "contract_number"]
    checks_df = DEFAULTERS_CHECK_ARCHIVE.read(spark, sample_dir).dropna()
    # Contracts without a month-end snapshot are excluded from every report, regardless of their checks.
    archived_pdf = checks_df.join(
        ACTIVITY_LOG.read(spark, sample_dir), join_keys, "left_semi"
    ).toPandas()
    derived_pdf = ledger_grace_checks(spark, sample_dir).toPandas()

    latest_pdf = archived_pdf.groupby(join_keys).max()
    joined_pdf = derived_pdf.merge(latest_pdf, on=join_keys)

    assert len(joined_pdf) > 0.9 * len(latest_pdf)
    assert (joined_pdf.paidperiod_x == joined_pdf.paidperiod_y).mean() > 0.8
    assert (joined_pdf.payment_date_x == joined_pdf.payment_date_y).mean() > 0.9
