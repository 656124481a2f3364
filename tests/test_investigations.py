"""Test that audits detect incentive gaming and unmatched payments injected into a realistic dataset."""

from collections import Counter
from datetime import datetime, time, timedelta
from random import Random

from duebook.plans import audits
from tests.books import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_register_entry,
    make_payment,
    read_book,
    make_snapshot,
    write_book,
)
from tests.compare import to_multiset, fetch_sql_rows


def is_sound_repayment(row):
    return (
        row["payment_classification"] == "Repayment"
        and all(row.values())
        and row["amount"] > 0
    )


def test_gaming_agents_are_flagged_with_correct_reason(spark, sample_dir, tmp_path):
    tables, rng = read_book(sample_dir), Random(3)
    agent_by_contract = {
        row["contract_number"]: row["current_agent_id"]
        for row in tables["contract_base"]
    }
    typical_agents = [
        agent for agent, _ in Counter(agent_by_contract.values()).most_common() if agent
    ][5:8]
    pattern_by_agent = dict(zip(typical_agents, ("token", "month_end", "refunded")))
    # Inject synthetic gaming: three agents each apply one pattern to a third of their contracts.
    pattern_by_contract = {
        contract: pattern_by_agent.get(agent_by_contract[contract])
        for contract in agent_by_contract
        if rng.random() < 1 / 3
    }
    ledger, token_payments = [], {}
    for row in tables["daily_transactions"]:
        pattern = (
            pattern_by_contract.get(row["contract_number"])
            if is_sound_repayment(row)
            else None
        )
        month_end_ts = datetime.combine(row["report_date"], time(20))
        if pattern == "token":
            token_payments[row["contract_number"], month_end_ts] = row | {"amount": 1}
        elif pattern == "month_end":
            ledger.append(row | {"payment_date": month_end_ts})
        elif pattern == "refunded":
            refund = {
                "payment_classification": "Refund",
                "payment_date": month_end_ts + timedelta(1),
            }
            ledger += [row, row | refund | {"amount": -row["amount"]}]
        else:
            ledger.append(row)
    tables["daily_transactions"] = [*ledger, *token_payments.values()]

    agents = audits.agent_gaming_detection(
        spark, write_book(tmp_path, **tables)
    ).collect()

    assert {
        row.current_agent_id: row.reasons for row in agents if row.flagged
    } == pattern_by_agent


def test_every_agent_is_scored_on_edge_case_data(spark, odd_dir):
    paying_months = {
        (row.current_agent_id, row.contract_number, row.report_date)
        for row in fetch_sql_rows("incentive_base_backfill", odd_dir)
        if row.current_agent_id and row.payment_count
    }
    agents = audits.agent_gaming_detection(spark, odd_dir).drop("reasons").collect()
    assert {row[0]: row.paying_months for row in agents} == Counter(
        agent for agent, *_ in paying_months
    )
    assert all(None not in row for row in agents)


def test_null_and_mistyped_contract_numbers_are_mostly_recovered(
    spark, sample_dir, tmp_path
):
    tables = read_book(sample_dir)
    rng = Random(4)
    expected_contracts = {}
    ledger = tables["daily_transactions"]
    ((pooled_account, _),) = Counter(
        row["contract_number"] for row in ledger
    ).most_common(1)
    registered_contracts = {row["contract_number"] for row in tables["contract_base"]}
    sampled_payments = filter(is_sound_repayment, rng.sample(ledger, 3000))
    payment_by_contract = {row["contract_number"]: row for row in sampled_payments}
    # Deliberately null out or mistype these contract numbers for the test.
    for contract in sorted(
        registered_contracts & payment_by_contract.keys() - {pooled_account}
    ):
        row = payment_by_contract[contract]
        row["contract_number"] = rng.choice(
            (None, contract + 5 * 10 ** rng.randint(4, 7))
        )
        expected_contracts[
            row["contract_number"], row["payment_date"], row["amount"]
        ] = contract

    unmatched_rows = audits.unmatched_payment_attribution(
        spark, write_book(tmp_path, **tables)
    ).collect()

    outcomes = Counter(
        (
            row.reason,
            row.suggested_contract
            and row.suggested_contract == expected_contracts[key],
        )
        for row in unmatched_rows
        if (key := (row.contract_number, row.payment_date, row.amount))
        in expected_contracts
    )
    assert outcomes.total() == len(expected_contracts)
    assert outcomes["unknown_contract", True] > 20 * outcomes["unknown_contract", None]
    assert outcomes["unknown_contract", True] > 50 * outcomes["unknown_contract", False]
    assert outcomes["no_contract", True] > outcomes["no_contract", None] / 2
    assert outcomes["no_contract", True] > 9 * outcomes["no_contract", False]
    assert {
        row.contract_number for row in unmatched_rows if row.reason == "pooled_account"
    } == {pooled_account}


def test_pooled_account_payments_are_often_attributed_correctly(
    spark, sample_dir, tmp_path
):
    tables = read_book(sample_dir)
    rng = Random(5)
    expected_contracts = {}
    ledger = tables["daily_transactions"]
    payment_counts = Counter(
        (row["contract_number"], row["created_date"]) for row in ledger
    )
    (((pooled_account, pooled_created_date), _),) = payment_counts.most_common(1)
    # Deliberately post these payments to the pooled account for the test.
    for row in filter(is_sound_repayment, rng.sample(ledger, 400)):
        if row["contract_number"] != pooled_account:
            expected_contracts[pooled_account, row["payment_date"], row["amount"]] = (
                row["contract_number"]
            )
            row.update(contract_number=pooled_account, created_date=pooled_created_date)

    unmatched_rows = audits.unmatched_payment_attribution(
        spark, write_book(tmp_path, **tables)
    ).collect()

    outcomes = Counter(
        row.suggested_contract and row.suggested_contract == expected_contracts[key]
        for row in unmatched_rows
        if (key := (row.contract_number, row.payment_date, row.amount))
        in expected_contracts
    )
    assert outcomes[True] > 0.4 * len(expected_contracts)
    assert outcomes[True] > 19 * outcomes[False]
    assert all(
        (row.confidence > 0.5) == bool(row.suggested_contract) for row in unmatched_rows
    )


def test_attribution_handles_each_evidence_type_and_ties(spark, tmp_path):
    # Each contract is credited with an instalment it never paid: (contract, month, instalment amount).
    credits = (
        (1230, FEBRUARY, 100),
        (1232, FEBRUARY, 100),
        (4560, MARCH, 70),
        (7890, MARCH, 80),
    )
    snapshots = [
        make_snapshot(
            contract,
            month,
            paidperiod=1 + (month >= credit_month),
            monthly_payment=amount,
        )
        for contract, credit_month, amount in credits
        for month in (JANUARY, FEBRUARY, MARCH)
    ]
    data_dir = write_book(
        tmp_path,
        activity_log=[*snapshots, make_snapshot(9999, MARCH, paidperiod=1)],
        contract_base=[
            make_register_entry(1230),
            make_register_entry(1232),
            make_register_entry(4560),
            make_register_entry(4560),
            make_register_entry(7890),
        ],
        daily_transactions=[
            make_payment(9999, "2025-03-01", 1, created_date=None),
            make_payment(4650, "2025-03-01", 2),
            make_payment(4650, "2025-03-01", 3, created_date="2024-01-01"),
            make_payment(1231, "2025-03-01", 4),
            make_payment(None, "2025-03-01", 70),
            *[make_payment(None, "2025-03-01", 80)] * 2,
            make_payment(None, "2025-02-01", 100),
            make_payment(None, "2025-02-01", None, payment_date=None),
        ],
    )

    unmatched_df = audits.unmatched_payment_attribution(spark, data_dir)

    attributions_df = unmatched_df.select(
        "amount", "suggested_contract", "evidence", "candidates", "rivals"
    )
    assert to_multiset(attributions_df) == {
        (1, 9999, "logged_contract", 1, 0): 1,
        (2, 4560, "mistyped_number", 1, 0): 1,
        (3, None, None, 0, 0): 1,
        (4, None, "mistyped_number", 2, 0): 1,
        (70, 4560, "missing_cash", 1, 0): 1,
        (80, None, "missing_cash", 1, 1): 2,
        (100, None, "missing_cash", 2, 0): 1,
        (None, None, None, 0, 0): 1,
    }
