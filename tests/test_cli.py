"""Test CLI option handling and error messages."""

import pytest

from duebook import cli
from duebook.catalog import QUERIES
from duebook.storage.batches import KeyedTable
from tests.books import write_book
from tests.compare import to_multiset


def test_run_date_and_grace_days_set_report_period(spark, odd_dir, capsys):
    cli.main(
        [
            "grace_interval",
            "--data",
            odd_dir,
            "--run-date",
            "2025-02-03",
            "--grace-days",
            "7",
        ]
    )
    assert capsys.readouterr().out.count("2025-02-07|\n") == 20


def test_upsert_processes_only_elapsed_grace_days(spark, odd_dir, tmp_path):
    path_args = ["--data", odd_dir, "--output-dir", str(tmp_path)]
    cli.main(["ageing_grace_upsert", "--run-date", "2025-04-03", *path_args])
    (path,) = (tmp_path / "live_ageing").iterdir()
    report_table = KeyedTable.existing(spark, str(path), ["contract_number"])
    assert report_table.last_batch() == 2
    assert set(to_multiset(report_table.read().select("updates"))) == {(0,), (1,), (2,)}


def test_missing_snapshots_exit_with_error_message(spark, tmp_path):
    path_args = ["--data", write_book(tmp_path), "--output-dir", str(tmp_path)]
    with pytest.raises(SystemExit, match="month_close: activity_log has no snapshot"):
        cli.main(["month_close", "--run-date", "2025-04-20", *path_args])


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="monthly_arrears: activity_log is missing"):
        cli.main(["monthly_arrears", "--data", str(tmp_path)])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ([], "required: --run-date"),
        (["--run-date", "2025-04-09", "--grace-days", "0"], "0 days of grace"),
    ],
)
def test_monthly_query_requires_valid_period(capsys, options, complaint):
    with pytest.raises(SystemExit):
        cli.main(["ageing_spool", "--data", "anywhere", *options])
    assert complaint in capsys.readouterr().err


def test_help_lists_every_query():
    help_words = cli.build_parser().format_help().split()
    assert set(QUERIES) <= set(help_words)
