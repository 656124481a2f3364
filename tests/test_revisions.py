"""Tests for month revisions, compared with reports recomputed from the corrected sources."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from duebook.jobs import revisions
from duebook.plans.audits import incentive_clawback
from duebook.plans.risk import reinstated_contracts
from tests.books import (
    FEBRUARY,
    MARCH,
    make_register_entry,
    make_forgiveness,
    month_end,
    make_payment,
    read_book,
    make_snapshot,
    write_book,
)
from tests.compare import to_multiset, fetch_sql_rows


def summarise_by_contract(base_rows):
    """Return each contract's total charged amount, total incentive and minimum status."""
    rows_by_contract = defaultdict(list)
    for row in base_rows:
        rows_by_contract[row.contract_number].append(row)
    return {
        contract: (
            sum(row.total_charged_amount or 0 for row in contract_rows),
            sum(row.total_incentive_collection or 0 for row in contract_rows),
            min(row.monthly_collection_status for row in contract_rows),
        )
        for contract, contract_rows in rows_by_contract.items()
    }


def expected_differences(before, after):
    old = summarise_by_contract(before)
    new = summarise_by_contract(after)
    changed = [contract for contract in old if old[contract] != new[contract]]
    assert changed
    return Counter(
        (
            contract,
            *(value for pair in zip(old[contract], new[contract]) for value in pair),
        )
        for contract in changed
    )


def test_restatement_matches_report_with_payments_booked_on_time(
    spark, odd_dir, tmp_path
):
    tables = read_book(odd_dir)
    for row in tables["daily_transactions"]:
        if row["payment_date"]:
            row["report_date"] = min(row["report_date"], month_end(row["payment_date"]))
    after = fetch_sql_rows(
        "incentive_base_table", write_book(tmp_path / "on_time", **tables)
    )

    changes = revisions.late_payment_restatement(spark, odd_dir, str(tmp_path))

    assert to_multiset(changes) == expected_differences(
        fetch_sql_rows("incentive_base_table", odd_dir), after
    )
    restated = spark.read.parquet(
        str(tmp_path / "restatement" / str(MARCH) / "restated")
    )
    assert to_multiset(restated) == Counter(map(tuple, after))


def drop_refunded_repayments(ledger):
    """Return the ledger without the refunded repayments booked in March.

    Each refund matches the latest unmatched repayment with the same contract and amount
    in the preceding 30 days.
    """
    stacks, refunded_ids = defaultdict(list), set()
    required_columns = ("contract_number", "payment_date", "amount")

    def sort_key(row):
        return (
            row["payment_date"],
            row["payment_classification"] == "Refund",
            row["report_date"],
        )

    for row in sorted(
        (row for row in ledger if all(map(row.get, required_columns))), key=sort_key
    ):
        stack = stacks[row["contract_number"], abs(row["amount"])]
        if (
            row["payment_classification"] in ("Repayment", "Check")
            and row["amount"] > 0
        ):
            stack.append(row)
        elif row["payment_classification"] == "Refund" and stack:
            if row["payment_date"] - stack[-1]["payment_date"] <= timedelta(hours=720):
                refunded_ids.add(id(stack.pop()))
    return [
        row
        for row in ledger
        if id(row) not in refunded_ids or row["report_date"] != MARCH
    ]


def test_clawback_matches_report_without_refunded_repayments(
    spark, sample_dir, tmp_path
):
    tables = read_book(sample_dir)
    lost_incentives = Counter()
    tables["daily_transactions"] = drop_refunded_repayments(
        tables["daily_transactions"]
    )
    for sign, data_dir in ((1, sample_dir), (-1, write_book(tmp_path, **tables))):
        for row in fetch_sql_rows("incentive_base_table", data_dir):
            incentive = row.total_incentive_collection or 0
            lost_incentives[row.contract_number, row.current_agent_id] += (
                sign * incentive
            )

    clawbacks = incentive_clawback(spark, sample_dir).collect()

    assert clawbacks
    assert {
        (row.contract_number, row.current_agent_id): row.clawback for row in clawbacks
    } == +lost_incentives


def test_one_refund_cancels_one_repayment(spark, tmp_path):
    # Contract -> (periods paid by February, payment dates, refund dates). Every amount is 100.
    scenarios = {
        1: (2, ["03-11", "03-11"], ["03-20"]),
        2: (1, ["03-05", "03-11"], ["03-20", "03-21"]),
        3: (1, ["03-05", "03-11"], ["03-20"]),
        4: (2, ["03-11"], ["04-10 00:00:00"]),
        5: (2, ["03-11"], ["04-10 00:00:01"]),
        6: (2, ["03-11"], ["03-10"]),
    }
    activity_log, ledger = [], []
    for contract, (paid_periods, payment_dates, refund_dates) in scenarios.items():
        activity_log += [make_snapshot(contract, FEBRUARY, paidperiod=paid_periods)]
        activity_log += [make_snapshot(contract, MARCH, paidperiod=3)]
        ledger += [make_payment(contract, f"2025-{day}") for day in payment_dates]
        refund_fields = {"payment_classification": "Refund"}
        ledger += [
            make_payment(contract, f"2025-{day}", -100, **refund_fields)
            for day in refund_dates
        ]
    register = [
        make_register_entry(contract, current_agent_id=10 * contract)
        for contract in scenarios
    ]
    data_dir = write_book(
        tmp_path,
        activity_log=activity_log,
        contract_base=register,
        daily_transactions=ledger,
    )

    clawbacks = incentive_clawback(spark, data_dir).drop(
        "status_before", "status_after"
    )

    assert set(to_multiset(clawbacks)) == {
        (2, 20, 200, 0, 200, 100, 100),
        (3, 30, 200, 100, 200, 100, 100),
        (4, 40, 100, 0, 100, 0, 100),
    }


def test_reinstated_contract_is_graded_as_forgiven_on_original_cycle(spark, tmp_path):
    repossession_dates = {
        1: "2025-02-27",
        2: "2025-02-28",
        3: "2025-03-31",
        4: "2025-02-01",
        5: "2025-02-01",
    }
    closing_overrides = {4: {"days_deficit": 0, "next_status_update": "2025-02-28"}}
    data_dir = write_book(
        tmp_path,
        activity_log=[
            *(make_snapshot(n, FEBRUARY) for n in repossession_dates),
            make_snapshot(6, FEBRUARY, status="REPOSSESSED"),
            *(
                make_snapshot(n, MARCH, **closing_overrides.get(n, {}))
                for n in (*repossession_dates, 6, 6)
            ),
        ],
        contract_base=[make_register_entry(n) for n in (*repossession_dates, 6)],
        daily_transactions=[make_payment(1, "2025-03-16", 10)],
        forgiven_contracts=[make_forgiveness(5, "2025-03-20")],
        repossessions=[
            {"contract_number": n, "repossessed_date": day}
            for n, day in repossession_dates.items()
        ],
    )

    reinstated = reinstated_contracts(spark, data_dir).drop("current_agent_id")

    due_date = date(2025, 3, 11)
    unpaid = "> 5days Delay Unpaid"
    revised = ["Revised Anniversary"] * 2
    assert to_multiset(reinstated) == {
        (
            1,
            date(2025, 2, 27),
            FEBRUARY,
            due_date,
            *revised,
            25,
            "1-5days Delay",
            unpaid,
        ): 1,
        (2, FEBRUARY, MARCH, due_date, *revised, 25, unpaid, unpaid): 1,
        (
            4,
            date(2025, 2, 1),
            FEBRUARY,
            due_date,
            "Defaulter",
            "Unpaid",
            25,
            unpaid,
            unpaid,
        ): 1,
        (
            5,
            date(2025, 2, 1),
            FEBRUARY,
            date(2025, 3, 20),
            *revised,
            16,
            unpaid,
            unpaid,
        ): 1,
        (6, FEBRUARY, MARCH, due_date, *revised, 25, unpaid, unpaid): 2,
    }
