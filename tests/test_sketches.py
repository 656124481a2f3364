"""Tests that estimates stay within their error bounds, even when sketches reach capacity."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from duebook.plans import cash, risk
from tests.books import MARCH, make_payment, read_book, make_snapshot, write_book
from tests.compare import fetch_sql_rows
from tests.odd_book import generate_edge_case_book


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case book plus an extra month that far exceeds every sketch's capacity."""
    rng = Random(2)
    # The account just over the 1% threshold comes first, where it is most likely to be evicted.
    payers = [-1] * 620
    payers += [
        rng.choice((-2, rng.getrandbits(40), rng.getrandbits(40)))
        for _ in range(60_000)
    ]
    ledger = [
        make_payment(payer, str(date(2024, 6, rng.randint(1, 4)))) for payer in payers
    ]
    activity_log = [
        make_snapshot(1, MARCH, days_deficit=-rng.randint(1, 10**6))
        for _ in range(60_000)
    ]
    folder = write_book(tmp_path_factory.mktemp("many"), **generate_edge_case_book())
    return write_book(folder, daily_transactions=ledger, activity_log=activity_log)


def test_paying_contract_estimates_are_within_five_percent(spark, data_dir):
    payers_by_day = defaultdict(list)
    for row in fetch_sql_rows("receipts", data_dir):
        payers_by_day[row.payment_day].append(row.contract_number)

    estimates = cash.approx_paying_contracts(spark, data_dir).collect()

    assert sorted(row.payment_day for row in estimates) == sorted(payers_by_day)
    for day, payment_count, daily_estimate, rolling_estimate in estimates:
        recent_payers = {
            payer
            for offset in range(30)
            for payer in payers_by_day[day - timedelta(offset)]
        }
        assert payment_count == len(payers_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(payers_by_day[day])), rel=0.05, abs=3
        )
        assert rolling_estimate == pytest.approx(len(recent_payers), rel=0.05, abs=3)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_book(data_dir)["activity_log"]:
        if (row["days_deficit"] or 0) < 0:
            groups[row["report_date"], row["tenure"]].append(-row["days_deficit"])

    estimates = risk.approx_overdue_percentiles(spark, data_dir).collect()

    assert len(estimates) == len(groups)
    for row in estimates:
        overdue_days = sorted(groups[row.report_date, row.tenure])
        assert (row.overdue_rows, row.max_days) == (len(overdue_days), overdue_days[-1])
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(overdue_days)), 1)
            assert (
                estimate
                in overdue_days[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(overdue_days))
                ]
            )


def test_detects_all_pooled_accounts_and_excludes_low_volume_accounts(spark, data_dir):
    ledger = (
        row
        for row in read_book(data_dir)["daily_transactions"]
        if row["contract_number"]
    )
    keys = [(row["report_date"], row["contract_number"]) for row in ledger]
    counts = Counter(keys)
    monthly_counts = Counter(month for month, _ in keys)

    detected = {
        tuple(row[:2]): row
        for row in cash.approx_pooled_accounts(spark, data_dir).collect()
    }

    assert {
        key for key, count in counts.items() if count >= monthly_counts[key[0]] / 100
    } <= set(detected)
    for key, row in detected.items():
        assert row.month_rows == monthly_counts[row.report_date]
        assert (
            abs(row.estimated_rows - counts[key]) <= row.month_rows / 200 <= counts[key]
        )
