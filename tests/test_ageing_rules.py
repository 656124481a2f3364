"""Test the ageing report's business rules against hand-calculated cases.

Unless a case overrides it, a lease started on 10 January 2025 and costs 100 per period. Two periods
had begun by the end of February and were paid; the third fell due on 11 March.
"""

from collections import defaultdict
from datetime import date

import pytest

from duebook import ReportPeriod
from duebook.jobs.publishing import ageing_spool_staged
from duebook.plans import monthly
from tests.books import (
    FEBRUARY,
    MARCH,
    make_grace_check,
    make_register_entry,
    make_forgiveness,
    make_payment,
    make_snapshot,
    write_book,
)

PAID = {"paidperiod": 3}
BOUGHT_OUT = {"status": "PAIDOFF", "paidperiod": 3}
LOCKED = {"days_deficit": -20, "next_status_update": "2025-02-20"}
# Periods of this lease begin on 1 March and on 31 March.
DUE_TWICE = {"created_date": "2025-01-30"}

CASES = {
    "on the day": {"closing": PAID, "payments": [("2025-03-11", 100)]},
    "a day late": {"closing": PAID, "payments": [("2025-03-12", 100)]},
    "five days late": {"closing": PAID, "payments": [("2025-03-16 23:59:59", 100)]},
    "six days late": {"closing": PAID, "payments": [("2025-03-17", 100)]},
    "late regular": {
        "closing": PAID,
        "payments": [("2025-02-09", 100), ("2025-03-20", 100)],
    },
    "prepaid": {"opening": PAID, "closing": PAID},
    "paid ahead": {"closing": {"paidperiod": 5}, "payments": [("2025-03-01", 150)] * 2},
    "token": {"payments": [("2025-03-01", 1)]},
    "arrears cleared": {
        "opening": {"paidperiod": 1},
        "closing": PAID,
        "payments": [("2025-03-01", 90), ("2025-03-02", 90)],
    },
    "arrears unpaid": {"opening": {"paidperiod": 1}, "closing": {"paidperiod": 1}},
    "paid only since": {"payments": [("2025-04-08", 100)]},
    "due twice": {
        "opening": DUE_TWICE | {"paidperiod": 1},
        "closing": DUE_TWICE,
        "payments": [("2025-03-01", 50)] * 2,
    },
    "past its term": {"closing": {"ltoperiod": 2, "paidperiod": 1}},
    "bought out": {
        "closing": BOUGHT_OUT,
        "revised": "2025-02-01",
        "payments": [("2025-03-20", 900)],
    },
    "paid off late": {
        "closing": BOUGHT_OUT | {"lto_exit_date": "2025-03-05"},
        "payments": [("2025-03-20", 900)],
    },
    "forgiven, long locked": {"closing": LOCKED, "revised": "2025-02-20"},
    "forgiven, stopped": {
        "closing": {"days_deficit": 0},
        "revised": "2025-02-20",
        "payments": [("2025-02-20", 100)],
    },
    "forgiven, paying": {"revised": "2025-02-20", "payments": [("2025-03-24", 100)]},
    "forgiven from April": {"revised": "2025-04-10"},
    "cured in grace": {"checks": [(3, "2025-04-02")]},
    "cured quickly": {"closing": DUE_TWICE, "checks": [(3, "2025-04-05")]},
    "overshot in grace": {"checks": [(4, "2025-04-02")]},
    "owner in grace": {"closing": {"ltoperiod": 3}, "checks": [(3, "2025-04-02")]},
    "checked twice": {"checks": [(2, None), (3, "2025-04-02")]},
    "lost": {"closing": {"new_active_status": "Lost"}},
    "unknown activity": {"closing": {"new_active_status": None}},
    "inactive before": {"opening": {"new_active_status": "Inactive"}},
    "sold outright": {"entry": {"tenure": "Outright plan"}},
    "nameless": {"entry": {"first_name": None, "tenure": "outright plan"}},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = defaultdict(list)
    for contract_number, case in enumerate(CASES.values()):
        tables["activity_log"] += [
            make_snapshot(contract_number, FEBRUARY, **case.get("opening", {})),
            make_snapshot(contract_number, MARCH, **case.get("closing", {})),
        ]
        tables["contract_base"].append(
            make_register_entry(contract_number, **case.get("entry", {}))
        )
        tables["daily_transactions"] += [
            make_payment(contract_number, *payment)
            for payment in case.get("payments", [])
        ]
        tables["defaulters_check"] += [
            make_grace_check(contract_number, *check)
            for check in case.get("checks", [])
        ]
        if "revised" in case:
            tables["forgiven_contracts"].append(
                make_forgiveness(contract_number, case["revised"])
            )
    return write_book(tmp_path_factory.mktemp("cases"), **tables)


def index_by_case(df):
    rows_by_case = defaultdict(list)
    for row in df.collect():
        rows_by_case[list(CASES)[row.contract_number]].append(row)
    return dict(rows_by_case)


@pytest.fixture(scope="module")
def report(spark, data_dir):
    return index_by_case(monthly.ageing_spool(spark, data_dir))


def values(rows, *columns):
    (row,) = rows
    return tuple(row[column] for column in columns)


def test_each_payment_status_rule_matches_expected_case(spark, data_dir):
    statuses = index_by_case(monthly.current_payment_status(spark, data_dir))
    expected = {
        "on the day": (1, "Ontime Repayment"),
        "late regular": (2, "Ontime Repayment"),
        "prepaid": (3, "Ontime Repayment"),
        "bought out": (4, "Ontime Repayment"),
        "paid off late": (5, "Delayed Repayment"),
        "a day late": (6, "Delayed Repayment"),
        "forgiven, long locked": (7, "Defaulter"),
        "forgiven, stopped": (8, "Defaulter"),
        "forgiven, paying": (9, "Revised Anniversary"),
        "token": (10, "Defaulter"),
    }
    actual = {
        case: values(statuses[case], "rule_no", "current_payment_status")
        for case in expected
    }
    assert actual == expected


@pytest.mark.parametrize(
    ("case", "at_month_end", "days", "after_grace"),
    [
        ("on the day", "Ontime", -99, "Ontime"),
        ("a day late", "1-5days Delay", 1, "1-5days Delay"),
        ("five days late", "1-5days Delay", 5, "1-5days Delay"),
        ("six days late", "> 5days Delay Paid", 6, "> 5days Delay Paid"),
        ("late regular", "> 5days Delay Paid", -99, "> 5days Delay Paid"),
        ("prepaid", "Ontime Repayment", -99, "Ontime Repayment"),
        ("token", "Unpaid", 25, "> 5days Delay Unpaid"),
        ("forgiven, paying", "Revised Anniversary", 14, "1-5days Delay"),
        ("cured in grace", "Unpaid", 22, "> 5days Delay Paid"),
        ("cured quickly", "Unpaid", 5, "1-5days Delay"),
        ("overshot in grace", "Unpaid", 22, "> 5days Delay Unpaid"),
    ],
)
def test_collection_statuses(report, case, at_month_end, days, after_grace):
    columns = (
        "monthly_collection_status",
        "final_collection_interval",
        "final_collection_status",
    )
    assert values(report[case], *columns) == (at_month_end, days, after_grace)


@pytest.mark.parametrize(
    ("case", "current", "prepaid", "overdue", "advance", "incentive"),
    [
        ("on the day", 100, 0, 0, 0, 100),
        ("prepaid", 0, 100, 0, 0, 100),
        ("paid ahead", 100, 0, 0, 200, 100),
        ("token", 0, 0, 0, 0, 100),
        ("arrears cleared", 100, 0, 100, 0, 180),
        ("arrears unpaid", 0, 0, None, 0, None),
        ("due twice", 0, 0, 200, 0, 100),
    ],
)
def test_collection_amounts(
    report, case, current, prepaid, overdue, advance, incentive
):
    assert values(
        report[case],
        "curr_month_collection",
        "prev_collection_curr_month",
        "overdue_payment",
        "current_for_advance",
        "total_incentive_collection",
    ) == (current, prepaid, overdue, advance, incentive)


def test_only_active_leases_are_reported(report):
    excluded_cases = {"lost", "unknown activity", "inactive before", "sold outright"}
    assert set(CASES) - set(report) == excluded_cases


def test_payment_count_distinguishes_never_paid_from_unpaid_this_month(report):
    assert values(
        report["arrears unpaid"], "payment_count", "total_charged_amount"
    ) == (None, None)
    assert values(
        report["paid only since"], "payment_count", "total_charged_amount"
    ) == (0, None)


def test_periods_due_are_capped_at_term_but_advanced_status_is_not(report):
    columns = ("expected_paidperiod", "owed_period", "advanced_status")
    assert values(report["past its term"], *columns) == (2, 2, -2)


def test_due_dates_are_extrapolated_backwards_from_future_cycle_start(report):
    due_dates = values(
        report["forgiven from April"], "exp_payment_date", "next_payment_date"
    )
    assert due_dates == (date(2025, 3, 11), date(2025, 4, 10))


def test_customer_name_is_null_when_first_name_is_null(report):
    assert values(report["nameless"], "customer_name") == (None,)


def test_report_has_one_row_per_grace_check(report):
    statuses = sorted(row.final_collection_status for row in report["checked twice"])
    assert statuses == ["> 5days Delay Paid", "> 5days Delay Unpaid"]


def test_strict_ownership_rule_requires_grace_check(spark, data_dir, report):
    def get_owner_cases(rows_by_case):
        return {
            case for case, rows in rows_by_case.items() if rows[0].own_status == "Owner"
        }

    assert get_owner_cases(report) == {"bought out", "paid off late", "owner in grace"}
    assert get_owner_cases(index_by_case(ageing_spool_staged(spark, data_dir))) == {
        "owner in grace"
    }


def test_longer_grace_window_extends_cutoff_date(spark, data_dir):
    report = index_by_case(
        monthly.grace_interval(spark, data_dir, ReportPeriod(MARCH, grace_days=10))
    )
    columns = ("final_collection_interval", "report_reference_date")
    assert values(report["token"], *columns) == (30, "2025-04-10")
