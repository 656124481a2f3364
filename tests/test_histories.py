"""Tables kept month by month end up the same however the months are split into runs."""

import pytest

from duebook.jobs import histories
from duebook.storage import named
from tests.books import APRIL, FEBRUARY, JANUARY, read_book, write_book
from tests.compare import assert_matches_sql, list_stored_files
from tests.stops import stopped_at_write

SOURCES = {
    histories.payment_summary_upsert: "daily_transactions",
    histories.contract_status_history: "activity_log",
}


@pytest.mark.parametrize("job", SOURCES)
def test_a_run_needs_only_the_new_months_and_applies_them_once(
    spark, odd_dir, tmp_path, job
):
    tables = read_book(odd_dir)
    output = tmp_path / "out"
    recent = {
        name: [row for row in tables[name] if row["report_date"] >= JANUARY]
        for name in ("activity_log", "daily_transactions")
    }
    recent_dir = write_book(tmp_path / "recent", **recent)

    job(spark, odd_dir, str(output), through=JANUARY)
    with stopped_at_write(2, finished=False):
        job(spark, recent_dir, str(output))
    job(spark, recent_dir, str(output))
    files = list_stored_files(output)

    assert_matches_sql(job(spark, odd_dir, str(output)), job.__name__, odd_dir)
    assert list_stored_files(output) == files


@pytest.mark.parametrize("job", SOURCES)
def test_an_open_a_skipped_and_a_corrected_month_are_picked_up(
    spark, odd_dir, tmp_path, job
):
    name = SOURCES[job]
    view = f"{named.create_scratch_database(spark)}.history"
    rows = read_book(odd_dir)[name]
    february, april = (
        [row for row in rows if row["report_date"] == m] for m in (FEBRUARY, APRIL)
    )
    finished = [row for row in rows if row["report_date"] not in (FEBRUARY, APRIL)]
    data_dir = write_book(tmp_path, **{name: finished})
    folder = tmp_path / f"{name}.parquet"
    write_book(data_dir, **{name: april[::2]})
    job(spark, data_dir, str(tmp_path / "out"))

    def assert_next_run_equals_a_fresh_one():
        job(spark, data_dir, str(tmp_path / "out"), view=view)
        assert_matches_sql(spark.table(view), job.__name__, data_dir)

    for late in (april[1::2], february):
        write_book(data_dir, **{name: late})
        assert_next_run_equals_a_fresh_one()
    (folder / "1.parquet").unlink()
    assert_next_run_equals_a_fresh_one()
