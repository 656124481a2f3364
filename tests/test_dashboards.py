"""Test catalog tables and the dashboard's fact and dimension tables."""

from collections import Counter, defaultdict

import pytest

from duebook.jobs import dashboards, publishing
from duebook.operators import grace
from duebook.operators.dashboard import DIMENSIONS, MEASURES
from duebook.period import DEFAULT_PERIOD
from duebook.plans.history import ageing_by_month
from duebook.storage import named, tables
from tests.books import FEBRUARY, MARCH
from tests.compare import assert_matches_sql, to_multiset, list_stored_files


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return publishing.ageing_backfill(spark, odd_dir).collect()


def expected_contract_summary(contract_number, rows):
    months = {row.report_date for row in rows}
    latest_rows = [row for row in rows if row.report_date == max(months)]
    status_sets = (
        {row[name] for row in latest_rows}
        for name in ("final_collection_status", "own_status")
    )
    resolved_statuses = (
        values.pop() if len(values) == 1 else "Conflicting" for values in status_sets
    )
    incentives = {row.total_incentive_collection for row in latest_rows} - {None}
    return (
        contract_number,
        max(months),
        len(months),
        len(latest_rows),
        *resolved_statuses,
        max(incentives, default=None),
    )


def test_republishing_earlier_month_preserves_contract_standing(
    spark, odd_dir, history
):
    database = named.create_scratch_database(spark)
    rows_by_contract = defaultdict(list)
    for row in history:
        if row.report_date in (FEBRUARY, MARCH):
            rows_by_contract[row.contract_number].append(row)
    expected = Counter(
        expected_contract_summary(*item) for item in rows_by_contract.items()
    )

    assert (
        to_multiset(dashboards.ageing_catalog_publish(spark, odd_dir, database))
        == expected
    )
    dashboards.publish_month(spark, database, database, FEBRUARY, DEFAULT_PERIOD)

    assert (
        to_multiset(spark.sql(f"SELECT * FROM {database}.contract_standing"))
        == expected
    )
    march_df = spark.table(f"{database}.incentive_base").filter(
        f"report_date = '{MARCH}'"
    )
    assert_matches_sql(march_df.drop("report_date"), "incentive_base_table", odd_dir)


def test_facts_reconcile_with_history_and_dimension_keys_are_stable(
    spark, odd_dir, tmp_path, history
):
    group_columns = [
        "report_date",
        *(column for attributes in DIMENSIONS.values() for column in attributes),
    ]
    expected = defaultdict(lambda: (0, 0, 0))
    for row in history:
        group_key = tuple(row[column] for column in group_columns)
        measures = (
            1,
            row.total_charged_amount or 0,
            row.total_incentive_collection or 0,
        )
        expected[group_key] = tuple(map(sum, zip(expected[group_key], measures)))

    facts = dashboards.dashboard_star_schema(spark, odd_dir, str(tmp_path)).collect()
    files_before = list_stored_files(tmp_path / "dashboard" / "facts")
    rerun_df = dashboards.dashboard_star_schema(
        spark, odd_dir, str(tmp_path), months=[FEBRUARY]
    )

    actual = Counter(
        tuple(row[column] for column in (*group_columns, *MEASURES)) for row in facts
    )
    assert actual == Counter(
        group_key + measures for group_key, measures in expected.items()
    )
    for key, attributes in DIMENSIONS.items():
        pairs = {
            (row[key], tuple(row[column] for column in attributes)) for row in facts
        }
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert to_multiset(rerun_df) == Counter(map(tuple, facts))
    rewritten_files = list_stored_files(tmp_path / "dashboard" / "facts") ^ files_before
    assert {file.parent.name for file in rewritten_files} == {f"report_date={FEBRUARY}"}


@pytest.mark.parametrize("looked_up", [1, 1000])
def test_edge_case_results_are_independent_of_skew_thresholds(
    spark, odd_dir, history, monkeypatch, looked_up
):
    monkeypatch.setattr(grace, "CROWDED_ROWS", 2)
    monkeypatch.setattr(tables, "LOOKED_UP_KEYS", looked_up)
    ageing_df = ageing_by_month(spark, odd_dir, DEFAULT_PERIOD, in_place=True)
    assert to_multiset(ageing_df.select(*history[0].asDict())) == Counter(
        map(tuple, history)
    )
