"""Scalability tests covering query plans, partition sizes and data skew."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from duebook.functions import spread
from duebook.jobs import dashboards, publishing
from duebook.jobs.loading import source_tables_load
from duebook.operators import cash_flow, ledger_audits
from duebook.operators.base_table import base_history
from duebook.operators.copies import except_all_skewed
from duebook.period import DEFAULT_PERIOD
from duebook.plans import monthly, performance
from duebook.plans.history import ageing_by_month
from duebook.session import temporary_settings
from duebook.sources import DAILY_TRANSACTIONS, PAYMENT_FILES, Book, payment_lines
from tests.books import (
    FEBRUARY,
    MARCH,
    make_grace_check,
    make_register_entry,
    make_snapshot,
    write_book,
)
from tests.compare import assert_matches_sql, to_multiset

# The JVM does not JIT-compile larger methods, and interpreting them is many times slower.
MAX_COMPILED_METHOD_BYTES = 8_000
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def max_partition_share(df, settings=NO_PARTITION_COALESCING):
    """Return the fraction of rows in the largest partition."""
    with temporary_settings(df.sparkSession, settings):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_report_prunes_snapshot_partitions_and_scans_ledger_once(
    spark, odd_dir, tmp_path, explain
):
    source_tables_load(spark, odd_dir, str(tmp_path))

    plan = explain(monthly.ageing_spool(spark, str(tmp_path / "sources" / "loaded")))

    nodes = plan.split("\n\n")
    snapshot_scans = [node for node in nodes if "activity_log.parquet" in node]
    (ledger_scan,) = [node for node in nodes if "daily_transactions.parquet" in node]
    assert snapshot_scans
    assert all(
        re.search("PartitionFilters: .*2025-(02-28|03-31)", scan)
        for scan in snapshot_scans
    )
    assert re.search(r"PushedFilters: .*In\(payment_classification", ledger_scan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def count_table_scans(plan):
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_report_is_built_lazily_with_expected_scan_counts(spark, odd_dir, explain):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    report = monthly.ageing_spool(spark, odd_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert count_table_scans(explain(report)) == {
        "activity_log": 4,
        "contract_base": 1,
        "daily_transactions": 1,
        "forgiven_contracts": 1,
        "defaulters_check": 1,
    }
    assert not get_job_ids("building")


def test_statements_plan_scans_ledger_once(spark, odd_dir, explain):
    statements = cash_flow.statements(DAILY_TRANSACTIONS.read(spark, odd_dir), 100)
    assert count_table_scans(explain(statements)) == {"daily_transactions": 1}


@pytest.mark.parametrize("limit", ["10MB", "-1"])
@pytest.mark.parametrize(
    "query", [monthly.ageing_spool, performance.agent_incentive_trend]
)
def test_generated_methods_stay_within_jit_size_limit(
    spark, odd_dir, explain, query, limit
):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": limit,
    }
    with temporary_settings(spark, settings):
        code = explain(query(spark, odd_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_COMPILED_METHOD_BYTES
    )


def test_worklist_applies_window_group_limit_before_shuffle(spark, odd_dir, explain):
    plan = explain(performance.collection_worklist(spark, odd_dir), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_filtering_accepted_lines_does_not_repeat_parsing(spark, odd_dir, explain):
    parsed = payment_lines.parse_lines(PAYMENT_FILES.read(spark, odd_dir))
    regex_count = explain(parsed, "simple").count("RLIKE")
    assert (
        0
        < explain(payment_lines.get_accepted_payments(parsed), "simple").count("RLIKE")
        == regex_count
    )


@pytest.mark.parametrize(
    "operator", [cash_flow.statements, ledger_audits.double_payments]
)
def test_skewed_account_is_spread_across_partitions(spark, operator):
    ledger = spark.range(60_000).selectExpr(
        "1L AS contract_number",
        "timestampadd(MINUTE, id * 5, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS payment_date",
        "CAST(100 AS DECIMAL(12, 2)) AS amount",
        "'Repayment' AS payment_classification",
    )
    assert max_partition_share(operator(ledger)) < 1 / 4


def test_except_all_skewed_spreads_duplicates_across_partitions(spark):
    left_df = spark.range(300_000).selectExpr(
        "CASE WHEN id < 1000 THEN id % 700 END AS value"
    )
    right_df = spark.range(500).selectExpr("CASE WHEN id > 6 THEN id END AS value")

    difference = except_all_skewed(left_df, right_df)

    expected = left_df.exceptAll(right_df).groupBy("value").count()
    assert to_multiset(difference.groupBy("value").count()) == to_multiset(expected)
    assert max_partition_share(difference) < 1 / 3


@pytest.mark.parametrize(
    ("checks", "snapshots"), [(200_001, 2), (2, 200_001), (2000, 2000)]
)
def test_contract_with_many_duplicates_is_spread_across_partitions(
    spark, tmp_path, checks, snapshots
):
    activity_log = [
        make_snapshot(contract, month)
        for contract in (1, 2)
        for month in (FEBRUARY, MARCH)
    ]
    data_dir = write_book(
        tmp_path,
        activity_log=activity_log + [make_snapshot(1, MARCH)] * (snapshots - 1),
        contract_base=[make_register_entry(1), make_register_entry(2)],
        defaulters_check=[make_grace_check(1, 3, "2025-04-02")] * checks,
    )

    report = monthly.ageing_spool(spark, data_dir)

    assert len(report.columns) == 48
    counts = report.groupBy("contract_number", "paidperiod_ii").count()
    assert set(to_multiset(counts)) == {(1, 3, checks * snapshots), (2, 2, 1)}
    assert max_partition_share(report) < 1 / 3
    assert max_partition_share(report, NO_BROADCASTS) < 1 / 3


def test_join_fanout_from_conflicting_snapshots_is_spread_across_partitions(
    spark, tmp_path
):
    closing_snapshots = [
        make_snapshot(1, MARCH, system_id=f"U{n}", days_deficit=n, status=f"S{n}")
        for n in range(101)
    ]
    activity_log = [make_snapshot(1, FEBRUARY), *closing_snapshots]
    data_dir = write_book(
        tmp_path, activity_log=activity_log, contract_base=[make_register_entry(1)]
    )

    report = monthly.ageing_spool(spark, data_dir)

    distinct_count = F.count_distinct("system_id", "days_deficit", "status")
    assert report.agg(F.count("*"), distinct_count).first() == (101**3, 101**3)
    assert max_partition_share(report, NO_BROADCASTS) < 1 / 3


def make_large_ledger(spark, num_payments):
    """Build a ledger with ten payments per contract, each on a different day."""
    return spark.range(num_payments).selectExpr(
        "id DIV 10 AS contract_number",
        "timestampadd(DAY, id % 10, TIMESTAMP_NTZ '2025-03-01 00:00:00') AS payment_date",
        "CAST(100 AS DECIMAL(12, 2)) AS amount",
        "'Repayment' AS payment_classification",
        "DATE '2025-03-31' AS report_date",
    )


@pytest.mark.parametrize("payments", [10_000, 40_000])
def test_statement_partition_size_stays_bounded_as_ledger_grows(
    spark, monkeypatch, payments
):
    monkeypatch.setattr(spread, "TASK_ROWS", 1000)
    statements = cash_flow.statements(make_large_ledger(spark, payments))
    assert max_partition_share(statements, {}) * payments < 1500


@pytest.mark.parametrize("payments", [10_000, 40_000])
def test_daily_collections_partition_size_stays_bounded_as_ledger_grows(
    spark, monkeypatch, payments
):
    monkeypatch.setattr(spread, "TASK_ROWS", 1000)
    register = spark.range(payments).selectExpr(
        "id AS contract_number", "id AS current_agent_id"
    )

    daily_totals = cash_flow.aggregate_agent_daily_collections(
        make_large_ledger(spark, payments), register
    )

    assert to_multiset(daily_totals.select("payments", "amount", "booked_late")) == {
        (1, 100, 0): payments
    }
    assert max_partition_share(daily_totals, {}) * payments < 1500


def test_payments_are_aggregated_before_register_join(spark, explain):
    register = spark.range(1, 100).selectExpr("id AS contract_number")
    with temporary_settings(spark, NO_BROADCASTS):
        unmatched = ledger_audits.find_unmatched_payments(
            make_large_ledger(spark, 1000), register
        )
        after_join, _, before_join = explain(unmatched, "simple").partition("Join")

    assert "partial_count" in before_join and "Aggregate" not in after_join
    assert to_multiset(unmatched.select("contract_number", "payments", "amount")) == {
        (0, 10, 1000): 1
    }


def count_record_shuffles(plan):
    """Count the shuffles that include both snapshot and register columns."""
    shuffles = [
        node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert shuffles
    return sum("system_id" in node and "customer_name" in node for node in shuffles)


def test_history_uses_bounded_partitions_without_shuffling_joined_rows(
    spark, odd_dir, explain, monkeypatch
):
    book = Book.read(spark, odd_dir)
    monkeypatch.setattr(spread, "TASK_ROWS", book.activity_log.count() // 5)
    with temporary_settings(spark, NO_BROADCASTS):
        history = base_history(book)

        assert count_record_shuffles(explain(history)) == 0
        assert history.select(F.spark_partition_id()).distinct().count() > 16
        trend = performance.agent_incentive_trend(spark, odd_dir)
        assert_matches_sql(trend, "agent_incentive_trend", odd_dir)


def test_backfill_shuffles_joined_rows_once_by_report_date(
    spark, odd_dir, explain, monkeypatch
):
    monkeypatch.setattr(publishing, "store_months", lambda rows, path, months: rows)
    with temporary_settings(spark, NO_BROADCASTS):
        history = publishing.ageing_backfill(spark, odd_dir)

        assert count_record_shuffles(explain(history)) == 1
        assert re.search(
            r"Exchange hashpartitioning\(report_date", explain(history, "simple")
        )


def test_duplicates_in_historical_month_are_spread_across_partitions(spark, tmp_path):
    data_dir = write_book(
        tmp_path,
        activity_log=[make_snapshot(1, FEBRUARY), *[make_snapshot(1, MARCH)] * 1000],
        contract_base=[make_register_entry(1)],
        defaulters_check=[make_grace_check(1, 3, "2025-04-02")] * 1000,
    )

    history = ageing_by_month(spark, data_dir, DEFAULT_PERIOD)

    assert history.count() == 1000 * 1000
    assert max_partition_share(history) < 1 / 3


def test_dashboard_aggregates_without_shuffling_joined_rows(
    spark, odd_dir, explain, monkeypatch
):
    materialise = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(dashboards, "materialise", materialise)
    with temporary_settings(spark, NO_BROADCASTS):
        with pytest.raises(InterruptedError):
            dashboards.dashboard_star_schema(spark, odd_dir)
        plan = explain(*materialise.call_args.args)

    assert count_record_shuffles(plan) == 0
    assert not re.search(r"Exchange\n.*monthly_collection_status", plan)
    assert len(re.findall(r"\) Sort\n.*\nArguments: .*created_date", plan)) == 1
    assert count_table_scans(plan)["daily_transactions"] == 2


@pytest.mark.parametrize(("checks", "snapshots"), [(300_000, 1), (1000, 1000)])
def test_in_place_history_spreads_skewed_contract_across_partitions(
    spark, tmp_path, checks, snapshots
):
    activity_log = [
        make_snapshot(contract, month)
        for contract in (1, 2)
        for month in (FEBRUARY, MARCH)
    ]
    data_dir = write_book(
        tmp_path,
        activity_log=activity_log + [make_snapshot(1, MARCH)] * (snapshots - 1),
        contract_base=[make_register_entry(1), make_register_entry(2)],
        defaulters_check=[make_grace_check(1, 3, "2025-04-02")] * checks
        + [make_grace_check(None, 3, None)] * 200,
    )

    history = ageing_by_month(spark, data_dir, DEFAULT_PERIOD, in_place=True)

    assert set(to_multiset(history.groupBy("contract_number").count())) == {
        (1, checks * snapshots),
        (2, 1),
    }
    assert max_partition_share(history) < 1 / 3
