"""Test reports against hand-calculated results on small datasets, covering both sides of each boundary."""

from datetime import date
from decimal import Decimal

import pytest

from duebook.catalog import QUERIES
from tests.books import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_grace_check,
    make_register_entry,
    make_payment,
    make_snapshot,
    write_book,
)
from tests.compare import assert_same_rows

ONTIME = "Ontime"
MINOR = "1-5days Delay"
LATE = "> 5days Delay Paid"
SIX_MONTH_ENDS = (
    date(2024, 10, 31),
    date(2024, 11, 30),
    date(2024, 12, 31),
    JANUARY,
    FEBRUARY,
    MARCH,
)


def day(month, day_of_month):
    return date(2025, month, day_of_month)


def make_paid_snapshots(contract, **paid_periods):
    months = {"january": JANUARY, "february": FEBRUARY, "march": MARCH}
    return [
        make_snapshot(contract, months[name], paidperiod=paid)
        for name, paid in paid_periods.items()
    ]


# Contract 1 pays on the due date, 2 pays a day late and 3 does not pay.
# Contract 4 has two agents; 5 fans out to four report rows.
AGENTS_BOOK = {
    "activity_log": [
        *(
            row
            for n in range(1, 6)
            for row in make_paid_snapshots(n, february=2, march=2 if n == 3 else 3)
        ),
        *make_paid_snapshots(5, march=3),
    ],
    "contract_base": [
        make_register_entry(
            contract,
            current_agent_id=agent,
            current_tm="South" if agent == 3 else "North",
        )
        for contract, agent in [(1, 1), (2, 1), (3, 2), (4, 2), (4, 3), (5, 3)]
    ],
    "daily_transactions": [
        *(
            make_payment(n, f"2025-03-{day_of_month}")
            for n, day_of_month in [(1, 11), (2, 12), (4, 11)]
        ),
        make_payment(5, "2025-03-01", 90),
    ],
    "defaulters_check": [make_grace_check(5, 3, None)] * 2,
}
# All contracts except 3 pay on time in February. In March, 1 is five days late, 2 is six days late,
# 4 has conflicting snapshots and 5 has no snapshot.
TWO_MONTHS_BOOK = {
    "activity_log": [
        *(
            row
            for n in (1, 2, 4)
            for row in make_paid_snapshots(n, january=1, february=2, march=3)
        ),
        *make_paid_snapshots(3, february=2, march=2),
        *make_paid_snapshots(4, march=2),
        *make_paid_snapshots(5, january=1, february=2),
    ],
    "contract_base": [make_register_entry(contract) for contract in range(1, 6)],
    "daily_transactions": [
        *(make_payment(contract, "2025-02-09") for contract in (1, 2, 4, 5)),
        *(
            make_payment(n, f"2025-03-{day_of_month}")
            for n, day_of_month in [(1, 16), (2, 17), (4, 11)]
        ),
    ],
}
# Instalments of 100 are due on 9 February, 11 March and 10 April.
INSTALMENTS_BOOK = {
    "activity_log": [
        make_snapshot(contract, MARCH, ltoperiod=4) for contract in (1, 2, 3)
    ],
    "contract_base": [
        *(make_register_entry(contract, customer_state="Hill") for contract in (1, 2)),
        make_register_entry(3, current_agent_id=2),
    ],
    "daily_transactions": [
        make_payment(contract, f"2025-{paid_at}", amount)
        for contract, payments in {
            1: {"02-09 08:00": 60, "02-09 23:59": 40, "03-16": 150, "05-01": 80},
            2: {"03-11": 100, "03-12": -100},
            3: {"02-28": 99, "03-12": 1, "03-17": 100},
        }.items()
        for paid_at, amount in payments.items()
    ],
}
DEFICITS_BOOK = {
    "activity_log": [
        make_snapshot(contract, month, days_deficit=deficit)
        for contract, deficits in enumerate(
            [(-6, -6, -6, 0, -6, -6), (-6, -6, None, -6, -5, 0), (-5, -1, 0), (0, 9)], 1
        )
        for month, deficit in zip(SIX_MONTH_ENDS, deficits)
    ]
}
# 30 January is 29 days before the end of February and 60 days before the end of March.
CLOSURES_BOOK = {
    "activity_log": [
        make_snapshot(1, FEBRUARY, created_date="2025-01-30", status="PAIDOFF"),
        make_snapshot(2, FEBRUARY, created_date="2025-01-29", new_active_status="Lost"),
        make_snapshot(2, MARCH, created_date="2025-01-29", status="PAIDOFF"),
        make_snapshot(3, MARCH, created_date="2025-01-30", status="PAIDOFF"),
        make_snapshot(4, MARCH, created_date="2025-01-30"),
    ]
}
COHORT_BOOK = {
    "activity_log": [
        *(
            make_snapshot(n, FEBRUARY, days_deficit=-91 if n == 1 else -90)
            for n in (1, 2, 3, 4)
        ),
        make_snapshot(1, MARCH),
        make_snapshot(2, MARCH, new_active_status="Lost"),
        make_snapshot(5, MARCH, new_active_status="Lost", tenure="Outright plan"),
    ]
}
# Contract 1 completes a partial payment on the last day of the grace period; 2 pays one day after it ends.
GRACE_BOOK = {
    "activity_log": [make_snapshot(contract, MARCH) for contract in (1, 2, 3, 4)],
    "daily_transactions": [
        *(make_payment(contract, "2025-02-09") for contract in (1, 2, 3, 4)),
        make_payment(1, "2025-03-20", 60),
        make_payment(1, "2025-04-05 23:59", 40),
        make_payment(2, "2025-04-06"),
        make_payment(3, "2025-04-01", "99.99"),
        make_payment(4, "2025-04-02", 5000),
    ],
}

CASES = {
    "agent_incentive_statement": (
        AGENTS_BOOK,
        (1, 2, 2, 200, 200, 0, 0, 0, 200, 0),
        (2, 2, 2, 100, 100, 0, 0, 0, 100, 0),
        (3, 2, 2, 190, 200, 0, 0, 0, 200, 0),
    ),
    "agent_incentive_payout": (
        AGENTS_BOOK,
        (1, 2, 200, 0, 0),
        (2, 1, 0, 1, 100),
        (3, 1, 100, 1, 100),
    ),
    "agent_leaderboard": (
        AGENTS_BOOK,
        ("North", 1, 2, 1, 0.5, 1, 2),
        ("North", 2, 2, 1, 0.5, 1, 2),
        ("South", 3, 2, 2, 1.0, 1, 1),
    ),
    "territory_collection_rollup": (
        AGENTS_BOOK,
        ("agent", "North", None, 1, 2, 2, 0, 200, 200),
        ("agent", "North", None, 2, 2, 2, 1, 100, 100),
        ("agent", "South", None, 3, 5, 2, 0, 460, 500),
        ("district", "North", None, None, 4, 4, 1, 300, 300),
        ("district", "South", None, None, 5, 2, 0, 460, 500),
        ("manager", "North", None, None, 4, 4, 1, 300, 300),
        ("manager", "South", None, None, 5, 2, 0, 460, 500),
        ("total", None, None, None, 9, 5, 1, 760, 800),
    ),
    "fan_out_audit": (
        AGENTS_BOOK,
        (4, 2, 2, 1, 1, 2, 1, 0, 0, 100),
        (5, 4, 1, 2, 1, 1, 1, 0, 2, 300),
    ),
    "collection_status_transitions": (
        TWO_MONTHS_BOOK,
        *(
            (MARCH, ONTIME, status, 1, 0.25)
            for status in (MINOR, LATE, "Conflicting", "Absent")
        ),
        (MARCH, "Absent", "Unpaid", 1, 1.0),
    ),
    "payment_allocation": (
        INSTALMENTS_BOOK,
        (1, day(2, 9), 2, 100, "current"),
        (1, day(3, 16), 3, 100, "current"),
        (1, day(3, 16), 4, 50, "advance"),
        (1, day(5, 1), 4, 50, "overdue"),
        (1, day(5, 1), None, 30, "unallocated"),
        (2, day(3, 11), 2, 100, "overdue"),
        (3, day(2, 28), 2, 99, "current"),
        (3, day(3, 12), 2, 1, "overdue"),
        (3, day(3, 17), 3, 100, "current"),
    ),
    "instalment_settlement": (
        INSTALMENTS_BOOK,
        (1, 2, day(2, 9), day(2, 9), 0, ONTIME),
        (1, 3, day(3, 11), day(3, 16), 5, MINOR),
        (1, 4, day(4, 10), day(5, 1), 21, LATE),
        (2, 2, day(2, 9), day(3, 11), 30, LATE),
        (2, 3, day(3, 11), None, None, "Unpaid"),
        (2, 4, day(4, 10), None, None, "Not due"),
        (3, 2, day(2, 9), day(3, 12), 31, LATE),
        (3, 3, day(3, 11), day(3, 17), 6, LATE),
        (3, 4, day(4, 10), None, None, "Not due"),
    ),
    "collection_efficiency": (
        INSTALMENTS_BOOK,
        (FEBRUARY, "Hill", 2, 200, 100, 100, 0.5),
        (FEBRUARY, None, 1, 100, 99, 1, 0.99),
        (MARCH, "Hill", 2, 200, 100, 0, 0.5),
        (MARCH, None, 1, 100, 100, 0, 1.0),
    ),
    "first_instalment_default": (
        INSTALMENTS_BOOK,
        (1, 2, 0, 0.0, 0.0),
        (2, 1, 1, 1.0, 3.0),
    ),
    "chronic_defaulters": (
        DEFICITS_BOOK,
        (1, 0, 5, 2, 3, 2, "chronic"),
        (2, 1, 3, 2, 2, 0, "occasional"),
        (3, 2, 0, 0, 0, 0, "minor"),
        (4, 0, 0, 0, 0, 0, "clean"),
    ),
    "time_to_ownership": (
        CLOSURES_BOOK,
        (12, 0, 4, 1, 0, 0, 0.75, 0.25),
        (12, 1, 3, 0, 1, 0, 0.5, 0.25),
        (12, 2, 2, 1, 0, 1, 0.25, 0.5),
    ),
    "vintage_default_curves": (
        COHORT_BOOK,
        (day(1, 1), 0, 4, 0, 0.0),
        (day(1, 1), 1, 4, 1, 0.25),
        (day(1, 1), 2, 4, 2, 0.5),
    ),
    "ledger_grace_checks": (
        GRACE_BOOK,
        (MARCH, 1, 3, day(4, 5)),
        (MARCH, 3, 2, day(4, 1)),
        (MARCH, 4, 12, day(4, 2)),
    ),
    "open_month_standing": (
        GRACE_BOOK,
        (1, 100, 100, 60, 40, 100, "in_arrears"),
        (2, 100, 100, 0, 100, 100, "in_arrears"),
        (3, 100, 100, 0, Decimal("99.99"), Decimal("100.01"), "in_arrears"),
        (4, 100, 100, 0, 5000, 0, "cured"),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_rows(spark, tmp_path, name):
    tables, *expected = CASES[name]
    result = QUERIES[name](spark, write_book(tmp_path, **tables))
    assert_same_rows([tuple(row) for row in result.collect()], expected)
