"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from duebook.catalog import QUERIES
from duebook.streaming import Pace, accounts, intake, repayments
from tests.books import (
    FEBRUARY,
    MARCH,
    make_payment,
    read_book,
    make_snapshot,
    write_book,
)
from tests.compare import assert_matches_sql, to_multiset
from tests.stops import count_writes, stopped_at_write

STREAMING_QUERY_NAMES = [name for name in QUERIES if name.startswith("stream_")]
STREAMING_SOURCES = ("activity_log", "daily_transactions", "payment_files")


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_out_of_order_and_replayed_batches_match_batch_result(
    spark, odd_dir, tmp_path, name
):
    tables = read_book(odd_dir)
    # Cures are measured against arrears, so the activity log must be complete from the start.
    sources = (
        STREAMING_SOURCES[1:] if name == "stream_grace_cures" else STREAMING_SOURCES
    )
    batches = [
        {source: tables[source][offset::4] for source in sources} for offset in range(4)
    ]
    data_dir = write_book(tmp_path / "in", **tables | batches[0])

    def run_stream():
        return QUERIES[name](
            spark, data_dir, str(tmp_path / "out"), pace=Pace(files_per_batch=1)
        )

    run_stream()
    write_book(data_dir, **batches[1])
    writes_per_batch = count_writes(run_stream)
    write_book(data_dir, **batches[2])
    for write_no in range(1, writes_per_batch + 1):
        with stopped_at_write(write_no, finished=True):
            run_stream()
    write_book(data_dir, **batches[3])

    assert_matches_sql(run_stream(), name, odd_dir)


def test_late_arriving_payment_merges_two_spells(spark, tmp_path):
    def ingest_and_get_spells(*payment_dates):
        data_dir = write_book(
            tmp_path / "in",
            daily_transactions=[make_payment(1, day) for day in payment_dates],
        )
        spells = repayments.stream_payment_spells(
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted(
            (str(row.first_day), row.payments, row.lapsed) for row in spells.collect()
        )

    separate_spells = [("2025-01-01", 1, True), ("2025-03-12", 1, False)]
    assert ingest_and_get_spells("2025-01-01", "2025-03-12") == separate_spells
    assert ingest_and_get_spells("2025-02-05") == [("2025-01-01", 3, False)]


def test_alert_is_emitted_only_after_previous_month_arrives(spark, tmp_path):
    def ingest_and_get_alerts(*snapshots):
        data_dir = write_book(tmp_path / "in", activity_log=snapshots)
        return to_multiset(
            accounts.stream_arrears_alerts(spark, data_dir, str(tmp_path / "out"))
        )

    overdue = make_snapshot(1, MARCH, days_deficit=-6)
    within_grace = make_snapshot(1, FEBRUARY, days_deficit=-5)
    assert ingest_and_get_alerts(overdue) == {}
    assert ingest_and_get_alerts(within_grace, overdue) == {(1, MARCH, FEBRUARY): 1}


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_book(
        tmp_path / "in", daily_transactions=[make_payment(1, "2025-03-01")]
    )
    intake.stream_payment_dedup(spark, data_dir, str(tmp_path / "out"))
    write_book(data_dir, daily_transactions=[make_payment(2, "2025-03-01")])
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        tmp_path / "in" / "daily_transactions.parquet" / "1.parquet",
        (one_year_ago, one_year_ago),
    )

    totals = intake.stream_payment_dedup(spark, data_dir, str(tmp_path / "out"))

    assert totals.first().payments == 2


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path):
    data_dir = write_book(
        tmp_path / "in", daily_transactions=[make_payment(1, "2025-03-01")]
    )
    pace = Pace(poll_seconds=1)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "live_ledger" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        totals_future = pool.submit(
            intake.stream_payment_dedup, spark, data_dir, str(tmp_path), pace
        )
        try:
            wait_for_batch(0)
            write_book(data_dir, daily_transactions=[make_payment(2, "2025-03-01")])
            wait_for_batch(1)
        finally:
            for stream in spark.streams.active:
                stream.stop()

    assert totals_future.result().first().payments == 2
