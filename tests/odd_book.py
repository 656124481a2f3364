"""Generate a random, synthetic contract book that satisfies only the source tables' guarantees.

Values are sampled from short lists around the business rule boundaries, so ties are common. Any
optional value may be null, rows may be duplicated or conflict, and some report dates are not
month ends.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from duebook.sources import DAILY_TRANSACTIONS
from tests.books import (
    FEBRUARY,
    MARCH,
    Row,
    make_grace_check,
    make_export_lines,
    make_forgiveness,
    month_end,
)

_REPORT_DATES = tuple(
    month_end(MARCH - timedelta(31 * months_back)) for months_back in range(5, -1, -1)
)
_OFF_CYCLE_REPORT_DATES = (
    date(2025, 1, 15),
    date(2025, 2, 25),
    date(2025, 3, 14),
    date(2025, 4, 30),
)
_TENURES = (*["12 months plan"] * 12, "Outright plan", "outright plan ")
_STATUSES = (*["ENABLED"] * 6, "LOCKED", "LOCKED", "PAIDOFF", "REPOSSESSED", "paidoff")
_ACTIVE_STATUSES = (*["Active"] * 14, "Inactive", "Lost", " lost")
_PERIODS_AHEAD = (-2, -1, -1, 0, 0, 1)
_DEFICITS = (-91, -90, -61, -60, -31, -30, -6, -5, -1, 0, 0, 1, 12, 12, 25, 40)
_TRANSACTION_CLASSES = (
    *["Repayment"] * 8,
    "Check",
    "Check",
    "Refund",
    "Voucher",
    "check ",
    "ChecK",
)
_AMOUNTS = ("100", "100", "100", "50", "33.33", "0.01", "0", "-100", "250", "10000")
_NAMES = (
    "Ada",
    "",
    " spaced ",
    'qu"ote',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "é😀",
)
_GAPS = tuple(
    timedelta(seconds=gap) for gap in (0, 1, 600, 601, 720 * 3600, 720 * 3600 + 1)
)
_TIMES = (time(0), time(12, 30), time(12, 45), time(23, 55))


def generate_edge_case_book(
    seed: int = 0, contracts: int = 300
) -> dict[str, list[Row]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    start_dates = {
        contract_number: date(2024, 9, 1) + timedelta(rng.randrange(220))
        for contract_number in range(1, contracts)
    }
    snapshots = [
        row for item in start_dates.items() for row in _make_snapshots(rng, *item)
    ]
    entries = [
        _make_register_entry(rng, *item)
        for item in start_dates.items()
        for _ in _random_repeats(rng, 0.95, 0.1)
    ]
    payments = _inject_nulls_and_duplicates(
        rng, [row for item in start_dates.items() for row in _make_payments(rng, *item)]
    )
    revisions = [
        make_forgiveness(
            contract_number, str(start_date + timedelta(rng.randrange(120)))
        )
        for contract_number, start_date in start_dates.items()
        for _ in _random_repeats(rng, 0.3, 0.05)
    ]
    checks = [
        make_grace_check(
            contract_number,
            (MARCH - start_date).days // 30 + rng.randint(0, 2),
            str(MARCH + timedelta(offset)),
        )
        for contract_number, start_date in start_dates.items()
        for offset in rng.choices(range(-1, 8), k=rng.choice((0, 0, 1, 1, 3)))
    ]
    return {
        "activity_log": _inject_nulls_and_duplicates(rng, snapshots, "contract_number"),
        "contract_base": _inject_nulls_and_duplicates(rng, entries, "contract_number"),
        "daily_transactions": payments,
        "forgiven_contracts": _inject_nulls_and_duplicates(rng, revisions),
        "defaulters_check": _inject_nulls_and_duplicates(rng, checks),
        "payment_files": _make_exports(rng, payments),
        "defaulters_check_archive": _inject_nulls_and_duplicates(
            rng, _make_archived_checks(checks)
        ),
        "repossessions": _inject_nulls_and_duplicates(
            rng, _make_repossessions(rng, start_dates)
        ),
    }


def _make_archived_checks(checks: list[Row]) -> list[Row]:
    """Shift the grace checks back one month to February, the only archived month."""
    return [
        {
            "contract_number": row["contract_number"],
            "paidperiod": row["paidperiod"] - 1,
            "payment_date": date.fromisoformat(row["payment_date"])
            - (MARCH - FEBRUARY),
            "report_date": FEBRUARY,
        }
        for row in checks
    ]


def _make_repossessions(rng: Random, start_dates: dict[int, date]) -> list[Row]:
    candidate_dates = [*_REPORT_DATES * 20, *start_dates.values()]
    return [
        {
            "contract_number": contract_number,
            "system_id": rng.choice(("", *[f"U{rng.randrange(200)}"] * 5)),
            "repossessed_date": rng.choice(candidate_dates),
        }
        for contract_number in range(2 * len(start_dates))
        for _ in _random_repeats(rng, 0.5, 0.2)
    ]


def _random_repeats(rng: Random, *probabilities: float) -> range:
    return range(sum(rng.random() < probability for probability in probabilities))


def _inject_nulls_and_duplicates(
    rng: Random, rows: list[Row], *required_columns: str
) -> list[Row]:
    """Null out a few optional values, duplicate a few rows and shuffle the result."""
    non_null_columns = (*required_columns, "report_date")
    dirty_rows = [
        {
            name: value
            for name, value in row.items()
            if name in non_null_columns or rng.random() > 0.04
        }
        for row in rows
    ]
    dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 12)
    return rng.sample(dirty_rows, len(dirty_rows))


def _make_snapshots(rng: Random, contract_number: int, start_date: date) -> list[Row]:
    term = rng.choice((1, 3, 4, 6, 12, 12))
    monthly_payment = rng.choice(("100", "100", "33.33", "0"))
    client_number = rng.randrange(400)
    system_id = rng.choice(("", f"U{rng.randrange(200)}"))
    report_dates = [
        day
        for day in _REPORT_DATES
        for _ in _random_repeats(rng, 0.95 if day > start_date else 0.1, 0.08)
    ]
    report_dates += [
        day for day in _OFF_CYCLE_REPORT_DATES for _ in _random_repeats(rng, 0.1)
    ]
    return [
        {
            "contract_number": contract_number,
            "client_number": client_number,
            "created_date": start_date + timedelta(rng.choice((*[0] * 20, 40))),
            "system_id": system_id,
            "full_initial_payment": 500,
            "monthly_payment": monthly_payment,
            "upfront_days": 30,
            "tenure": rng.choice(_TENURES),
            "ltoperiod": term,
            "paidperiod": min(term, (day - start_date).days // 30 + 1)
            + rng.choice(_PERIODS_AHEAD),
            "status": rng.choice(_STATUSES),
            "new_active_status": rng.choice(_ACTIVE_STATUSES),
            "total_days_activated": 60,
            "last_status_update": datetime.combine(day, rng.choice(_TIMES)),
            "next_status_update": day + timedelta(rng.choice((-32, -31, -30, 5))),
            "days_deficit": rng.choice(_DEFICITS),
            "lto_exit_date": start_date + timedelta(30 * rng.choice((1, term))),
            "report_date": day,
        }
        for day in report_dates
    ]


def _make_register_entry(rng: Random, contract_number: int, start_date: date) -> Row:
    return {
        "contract_number": contract_number,
        "current_tm": rng.choice(("North", "north", "")),
        "current_agent_id": rng.choice((1, 1, 1, 1, 1, 2, 3, 4, 5)),
        "first_name": rng.choice(_NAMES),
        "last_name": rng.choice(_NAMES),
        "customer_state": rng.choice(("Hill", "Hill ", "Öst")),
        "customer_district": rng.choice(("Upper", "")),
        "agent_district": rng.choice(("Upper", "Lower")),
        "tenure": rng.choice(_TENURES),
        "created_date": start_date + timedelta(rng.choice((*[0] * 8, -45, 45))),
    }


def _make_payments(rng: Random, contract_number: int, start_date: date) -> list[Row]:
    rows = []
    # Contract 1 is a hot key: a pooled account with about a third of the ledger rows.
    for _ in range(700 if contract_number == 1 else rng.choice((0, 1, 3, 6, 12))):
        random_day = start_date + timedelta(rng.randrange(200))
        day = rng.choice((random_day, MARCH + timedelta(rng.randint(-35, 7))))
        paid_at = datetime.combine(day, rng.choice(_TIMES))
        amount = rng.choice(_AMOUNTS)
        for gap in (timedelta(0), *rng.choices(_GAPS, k=rng.choice((0, 0, 0, 2)))):
            booking_date = day + gap + timedelta(rng.choice((*[0] * 8, -20, 20, 70)))
            rows.append(
                {
                    "contract_number": contract_number,
                    "created_date": start_date,
                    "payment_date": paid_at + gap,
                    "amount": amount,
                    "payment_classification": rng.choice(_TRANSACTION_CLASSES),
                    "report_date": rng.choice(
                        (*[month_end(booking_date)] * 60, *_OFF_CYCLE_REPORT_DATES)
                    ),
                }
            )
    return rows


def _make_exports(rng: Random, payments: list[Row]) -> list[Row]:
    """Build three export files with duplicate ledger rows, new rows and deliberately malformed lines."""
    csv_lines = [
        ",".join(str(row.get(name, "")) for name in DAILY_TRANSACTIONS.columns)
        for row in payments[:40]
    ]
    csv_lines += [text.replace(":00,", ":01,") for text in csv_lines[:10]]
    csv_lines += [text[: rng.randrange(len(text))] for text in csv_lines[:10]]
    csv_lines += [text.replace("0", "O", 1) for text in csv_lines[:10]]
    return [
        line
        for file_no in range(3)
        for line in make_export_lines(
            rng.choices(csv_lines, k=50), f"{file_no}.csv", first_id=100 * file_no
        )
    ]
