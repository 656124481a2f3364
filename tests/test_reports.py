"""Test reports that have no reference SQL query against naive reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from duebook.operators import arrears, cash_flow, report_audits
from duebook.plans import performance, risk
from duebook.sources import DAILY_TRANSACTIONS
from tests.books import FEBRUARY, MARCH, read_book, make_snapshot, write_book
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    index_by_contract,
    fetch_sql_rows,
)


def test_grace_reprieves_match_report_rerun_for_each_grace_period(
    spark, odd_dir, tmp_path
):
    tables, expected = read_book(odd_dir), []
    dated_checks = [row for row in tables["defaulters_check"] if row["payment_date"]]
    for grace_days in range(6):
        grace_end = MARCH + timedelta(grace_days)
        checks = [
            row for row in dated_checks if MARCH < row["payment_date"] <= grace_end
        ]
        data_dir = write_book(
            tmp_path / str(grace_days), **tables | {"defaulters_check": checks}
        )
        statuses_by_contract = defaultdict(set)
        for row in fetch_sql_rows("final_collection_status", data_dir):
            statuses_by_contract[row.contract_number].add(row.final_collection_status)
        unpaid_count = sum(
            statuses == {"> 5days Delay Unpaid"}
            for statuses in statuses_by_contract.values()
        )
        expected.append(
            (
                grace_days,
                grace_end,
                len(statuses_by_contract),
                unpaid_count,
                expected[0][3] - unpaid_count if grace_days else 0,
            )
        )

    assert expected[-1][-1] > 0
    assert (
        sorted(performance.grace_reprieves_by_day(spark, odd_dir).collect()) == expected
    )


def test_statement_is_unchanged_when_large_accounts_are_split(spark, odd_dir):
    statement_df = cash_flow.statements(
        DAILY_TRANSACTIONS.read(spark, odd_dir), small_account_rows=15
    )
    assert_matches_sql(statement_df, "contract_statement", odd_dir)


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark):
    report_df = spark.range(50_001).selectExpr(
        "id contract_number", "'any' final_collection_status"
    )
    duplicated_df = report_df.union(
        report_df.filter("contract_number < 20000")
    ).orderBy(F.rand(1))

    sample = index_by_contract(report_audits.draw_stratified_sample(report_df, seed=1))

    quintile_counts = Counter(contract * 5 // 50_001 for contract in sample)
    assert len(sample) == 1001
    assert all(150 < quintile_counts[quintile] < 250 for quintile in range(5))
    assert (
        index_by_contract(report_audits.draw_stratified_sample(duplicated_df, seed=1))
        == sample
    )
    assert (
        len(
            index_by_contract(
                report_audits.draw_stratified_sample(report_df, seed=2)
            ).keys()
            & sample.keys()
        )
        < 60
    )


def apply_transitions(distribution, transition_counts):
    """Advance the bucket distribution by one Markov step, in proportion to `transition_counts`."""
    next_distribution = Counter()
    for bucket, contracts in distribution.items():
        outgoing = Counter(
            {
                to_bucket: count
                for (from_bucket, to_bucket), count in transition_counts.items()
                if from_bucket == bucket
            }
        )
        if bucket in ("paid_off", "lost") or not outgoing:
            outgoing = Counter([bucket])
        for to_bucket, count in outgoing.items():
            next_distribution[to_bucket] += contracts * count / outgoing.total()
    return next_distribution


def test_projection_applies_historical_transitions_each_month(spark, odd_dir):
    term_by_contract = {}
    for row in read_book(odd_dir)["activity_log"]:
        contract, term = row["contract_number"], row["ltoperiod"]
        if term is not None:
            term_by_contract[contract] = max(term, term_by_contract.get(contract, term))
    transitions_by_term = defaultdict(Counter)
    distribution_by_term = defaultdict(Counter)
    expected = []
    for row in fetch_sql_rows("bucket_moves", odd_dir):
        if row.report_date <= FEBRUARY:
            transitions_by_term[term_by_contract.get(row.contract_number)][
                row.from_bucket, row.to_bucket
            ] += 1
    for row in fetch_sql_rows("monthly_arrears", odd_dir):
        if row.report_date == MARCH:
            distribution_by_term[term_by_contract.get(row.contract_number)][
                row.bucket
            ] += 1
    for term, distribution in distribution_by_term.items():
        for months_ahead in range(13):
            expected += [
                (term, months_ahead, bucket, float(distribution[bucket]))
                for bucket in arrears.BUCKETS
            ]
            distribution = apply_transitions(distribution, transitions_by_term[term])

    assert_same_rows(
        list(map(tuple, risk.arrears_projection(spark, odd_dir).collect())), expected
    )


def test_loss_probability_matches_markov_absorption_probability(spark, odd_dir):
    past_transitions = (
        row
        for row in fetch_sql_rows("bucket_moves", odd_dir)
        if row.report_date < MARCH
    )
    transition_counts = Counter(
        (row.from_bucket, row.to_bucket) for row in past_transitions
    )
    loss_probabilities = {}
    for bucket in arrears.BUCKETS:
        distribution = {bucket: 1.0}
        for _ in range(500):
            distribution = apply_transitions(distribution, transition_counts)
        loss_probabilities[bucket] = float(distribution["lost"])
    expected = [
        (
            contract,
            bucket,
            outstanding,
            loss_probabilities[bucket],
            outstanding and float(outstanding) * loss_probabilities[bucket],
        )
        for contract, report_date, _, bucket, outstanding in fetch_sql_rows(
            "open_accounts", odd_dir
        )
        if report_date == MARCH
    ]

    provisions_df = risk.lifetime_loss_provision(spark, odd_dir)

    assert_same_rows(list(map(tuple, provisions_df.collect())), expected)


def test_closed_bucket_cycle_has_zero_loss_probability(spark, tmp_path):
    deficits = {(1, FEBRUARY): 0, (1, MARCH): -3, (2, FEBRUARY): -3, (2, MARCH): 0}
    snapshots = [
        make_snapshot(*contract_month, days_deficit=deficit)
        for contract_month, deficit in deficits.items()
    ]
    provisions_df = risk.lifetime_loss_provision(
        spark, write_book(tmp_path, activity_log=snapshots)
    )
    assert to_multiset(provisions_df.select("loss_probability")) == {(0.0,): 2}
