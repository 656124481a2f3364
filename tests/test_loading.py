"""Test ingestion: typed loads, validation, and parsing and merging export lines into the ledger."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.jobs import loading
from duebook.plans.monthly import ageing_spool
from duebook.storage import tables
from tests.books import (
    APRIL,
    FEBRUARY,
    MARCH,
    make_register_entry,
    make_export_lines,
    make_payment,
    make_snapshot,
    write_book,
)
from tests.compare import assert_matches_sql, to_multiset, list_stored_files
from tests.stops import stopped_at_write

VALID_LINE = "7,2025-01-10,2025-04-07 08:30:00,100.5,Repayment,2025-04-30"
# Valid and deliberately malformed export lines, mapped to the expected reject reason (None if valid).
EXPECTED_REJECT_REASONS = {
    VALID_LINE: None,
    ",,,,,2025-04-30": None,
    "999999999999999999,1900-01-01,2024-02-29 23:59:59,-9999999999.99, x ,2025-04-30": None,
    "": "field_count",
    VALID_LINE + ",": "field_count",
    "x,y,z,w,v,u": "contract_number",
    " 7,,,,,2025-04-30": "contract_number",
    "7\n,,,,,2025-04-30": "contract_number",
    "٧,,,,,2025-04-30": "contract_number",
    "1000000000000000000,,,,,2025-04-30": "contract_number",
    ",0000-00-00,,,,2025-04-30": "created_date",
    ",1899-12-31,,,,2025-04-30": "created_date",
    ",1900-02-29,,,,2025-04-30": "created_date",
    ",2025-1-10,,,,2025-04-30": "created_date",
    ",,2025-04-07,,,2025-04-30": "payment_date",
    ",,2025-04-07 24:00:00,,,2025-04-30": "payment_date",
    ",,2025-04-31 08:30:00,,,2025-04-30": "payment_date",
    ",,,1e3,,2025-04-30": "amount",
    ",,,1.234,,2025-04-30": "amount",
    ",,,.5,,2025-04-30": "amount",
    ",,,12345678901,,2025-04-30": "amount",
    "7,,,,,": "report_date",
    "7,,,,,2025-04-30\r": "report_date",
}


def test_every_line_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    data_dir = write_book(
        tmp_path / "in", payment_files=make_export_lines(EXPECTED_REJECT_REASONS)
    )

    parsed_df = loading.payment_file_ingest(spark, data_dir, str(tmp_path))

    rows = parsed_df.orderBy("line_id").collect()
    assert [row.reject_reason for row in rows] == list(EXPECTED_REJECT_REASONS.values())
    paid_at = datetime(2025, 4, 7, 8, 30)
    assert rows[0] == (
        1,
        7,
        date(2025, 1, 10),
        paid_at,
        Decimal("100.5"),
        "Repayment",
        APRIL,
        None,
    )
    assert_matches_sql(parsed_df, "payment_file_ingest", data_dir)
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "ingest" / "quarantine")
    ).collect()
    assert {row.raw_line for row in quarantined_rows} == {
        line for line, reason in EXPECTED_REJECT_REASONS.items() if reason
    }


def test_merge_inserts_only_missing_occurrences_and_is_idempotent(spark, tmp_path):
    existing_payments = [
        make_payment(7, "2025-03-07"),
        make_payment(7, "2025-04-07 08:30:00", "100.5"),
    ]
    incoming_lines = make_export_lines([VALID_LINE] * 3 + [",,,,,2025-04-30"])
    data_dir = write_book(
        tmp_path / "in",
        daily_transactions=existing_payments,
        payment_files=incoming_lines,
    )
    output_dir = tmp_path / "out"
    with stopped_at_write(1, finished=False):
        loading.payment_file_merge(spark, data_dir, str(output_dir))

    first_result = to_multiset(
        loading.payment_file_merge(spark, data_dir, str(output_dir))
    )
    files_before = list_stored_files(output_dir)
    rerun_result = to_multiset(
        loading.payment_file_merge(spark, data_dir, str(output_dir))
    )

    assert set(first_result) == {
        (MARCH, 1, 0, 0, 1, 100),
        (APRIL, 1, 3, 1, 4, Decimal("301.5")),
    }
    assert set(rerun_result) == {
        (MARCH, 1, 0, 0, 1, 100),
        (APRIL, 4, 0, 4, 4, Decimal("301.5")),
    }
    assert list_stored_files(output_dir) == files_before


def test_reloading_month_overwrites_loaded_and_quarantine_partitions(spark, tmp_path):
    initial_rows = [
        make_payment(contract, day)
        for contract in (1, None)
        for day in ("2025-02-07", "2025-03-07")
    ]
    corrected_rows = [make_payment(1, "2025-03-07"), make_payment(2, "2025-03-07")]
    for name, ledger in {"first": initial_rows, "corrected": corrected_rows}.items():
        data_dir = write_book(tmp_path / name, daily_transactions=ledger)
        loading.source_tables_load(spark, data_dir, str(tmp_path))

    def read_stored_keys(subdir):
        df = spark.read.parquet(
            str(tmp_path / "sources" / subdir / "daily_transactions.parquet")
        )
        return to_multiset(df.select("contract_number", "report_date"))

    assert read_stored_keys("loaded") == {
        (1, FEBRUARY): 1,
        (1, MARCH): 1,
        (2, MARCH): 1,
    }
    assert read_stored_keys("quarantine") == {(None, FEBRUARY): 1}


def test_load_counts_written_rows_from_parquet_footers(spark, tmp_path, monkeypatch):
    ledger = [make_payment(1, "2025-03-07")] * 2 + [
        make_payment(None, "2025-02-07")
    ] * 2
    data_dir = write_book(
        tmp_path / "in",
        daily_transactions=ledger,
        contract_base=[make_register_entry(None)],
    )
    original_write = tables.write_partitions

    def write_footers_only(df, path, partition_by):
        original_write(df, path, partition_by)
        for file in list_stored_files(Path(path)):
            content = file.read_bytes()
            footer_size = int.from_bytes(content[-8:-4], "little") + 8
            # Deliberately corrupt the row data by zeroing everything before the footer.
            file.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
            file.with_name(f".{file.name}.crc").unlink()

    monkeypatch.setattr(tables, "write_partitions", write_footers_only)

    reconciliation_df = loading.source_tables_load(spark, data_dir, str(tmp_path))

    assert_matches_sql(reconciliation_df, "source_tables_load", data_dir)
    assert not reconciliation_df.inputFiles()
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_reconciliation_reports_rows_lost_on_write(spark, tmp_path, monkeypatch):
    data_dir = write_book(
        tmp_path / "in", daily_transactions=[make_payment(1, "2025-03-07")] * 3
    )
    original_write = tables.write_partitions
    monkeypatch.setattr(
        tables, "write_partitions", lambda df, *args: original_write(df.limit(2), *args)
    )

    reconciliation_df = loading.source_tables_load(
        spark, data_dir, str(tmp_path), [MARCH, APRIL]
    )

    assert to_multiset(reconciliation_df.dropna()) == {
        ("daily_transactions", MARCH, 3, 2, 0, 1): 1
    }


@pytest.mark.parametrize("months", [None, [APRIL]])
def test_empty_load_lists_only_small_tables(spark, tmp_path, months):
    data_dir = write_book(tmp_path / "in")
    reconciliation_df = loading.source_tables_load(
        spark, data_dir, str(tmp_path), months
    )
    assert_matches_sql(reconciliation_df, "source_tables_load", data_dir)


def test_validation_writes_failed_rows_matching_counts(spark, tmp_path):
    data_dir = write_book(
        tmp_path / "in",
        activity_log=[
            make_snapshot(1, MARCH),
            *[make_snapshot(2, MARCH, status=" paidOff")] * 3,
        ],
        contract_base=[make_register_entry(1)],
    )

    counts = loading.source_validation(spark, data_dir, str(tmp_path)).collect()

    expected = {"unknown_contract": 3, "label_spelling": 3, "repeated_row": 2}
    assert len(counts) == 21
    assert {row.check_name: row.failed for row in counts if row.failed} == expected
    failures = spark.read.parquet(str(tmp_path / "validation_failures")).collect()
    assert {row.check_name: row.failed for row in failures} == expected
    assert {json.loads(row.record)["contract_number"] for row in failures} == {2}
