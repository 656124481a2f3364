"""Builders for small test lease books. All people, places and amounts are fictitious."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from duebook.period import end_of_month_before
from duebook.sources import (
    DEFAULTERS_CHECK_ARCHIVE,
    PAYMENT_FILES,
    REPORT_SOURCES,
    REPOSSESSIONS,
)

Row = dict[str, Any]

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)

_TABLES = {
    table.name: table
    for table in (
        *REPORT_SOURCES,
        PAYMENT_FILES,
        DEFAULTERS_CHECK_ARCHIVE,
        REPOSSESSIONS,
    )
}
# Maps each Spark type to its Arrow type and string parser.
_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
}


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return end_of_month_before(date(day.year + day.month // 12, day.month % 12 + 1, 1))


def make_snapshot(contract: int, report_date: date, **overrides: Any) -> Row:
    """Build a snapshot of a 12-period lease at 100 per period, with period 3 due on 11 March 2025."""
    return {
        "contract_number": contract,
        "report_date": report_date,
        "created_date": "2025-01-10",
        "monthly_payment": 100,
        "tenure": "12 months plan",
        "ltoperiod": 12,
        "paidperiod": 2,
        "status": "ENABLED",
        "new_active_status": "Active",
        "days_deficit": 10,
        "lto_exit_date": "2026-01-05",
    } | overrides


def make_register_entry(contract: int, **overrides: Any) -> Row:
    """Build the contract register row for the lease from `make_snapshot`."""
    return {
        "contract_number": contract,
        "current_agent_id": 1,
        "first_name": "Test",
        "last_name": "Customer",
        "tenure": "12 months plan",
        "created_date": "2025-01-10",
    } | overrides


def make_payment(
    contract: int | None, paid_at: str, amount: Any = 100, **overrides: Any
) -> Row:
    """Build a repayment row, booked in the month it was paid."""
    return {
        "contract_number": contract,
        "created_date": "2025-01-10",
        "payment_date": paid_at,
        "amount": amount,
        "payment_classification": "Repayment",
        "report_date": month_end(datetime.fromisoformat(paid_at)),
    } | overrides


def make_grace_check(contract: int, paidperiod: int | None, paid_on: str | None) -> Row:
    """Build a grace check result row."""
    return {
        "contract_number": contract,
        "paidperiod": paidperiod,
        "payment_date": paid_on,
    }


def make_forgiveness(contract: int, anniversary: str | None) -> Row:
    """Build a forgiveness row with a revised anniversary date."""
    return {"contractnumber": contract, "new_anniversary_date": anniversary}


def make_export_lines(
    lines: Iterable[str], file_name: str = "day.csv", first_id: int = 0
) -> list[Row]:
    """Build the rows of an export file: a header with ID `first_id`, followed by `lines`."""
    return [
        {
            "line_id": first_id + index,
            "file_name": file_name,
            "line_no": index + 1,
            "raw_line": line,
        }
        for index, line in enumerate(["header", *lines])
    ]


def write_book(data_dir: Path | str, **tables: Iterable[Row]) -> str:
    """Append a Parquet file to each given table and return the data directory.

    Other tables are created empty if they do not exist. Columns omitted from a row are null.
    """
    for name, table in _TABLES.items():
        path = Path(table.path(str(data_dir)))
        if name in tables or not path.exists():
            rows = list(tables.get(name, ()))
            columns = {
                field: _to_arrow_array(rows, field, dtype)
                for field, dtype in table.columns.items()
            }
            path.mkdir(parents=True, exist_ok=True)
            file = path / f"{len(list(path.iterdir()))}.parquet"
            # Spark ignores underscore-prefixed files, so a running stream never reads a partial file.
            pq.write_table(pa.table(columns), path / "_unfinished")
            (path / "_unfinished").rename(file)
    return str(data_dir)


def _to_arrow_array(rows: list[Row], column: str, dtype: str) -> pa.Array:
    arrow_type, parse = _TYPES[dtype]
    values = (row.get(column) for row in rows)
    return pa.array(
        [None if value is None else parse(str(value)) for value in values], arrow_type
    )


def read_book(data_dir: str) -> dict[str, list[Row]]:
    """Load every table in a small data directory into memory, keyed by table name."""
    paths = {name: table.path(data_dir) for name, table in _TABLES.items()}
    return {name: pq.read_table(path).to_pylist() for name, path in paths.items()}
