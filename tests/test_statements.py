"""Tests for the reference SQL statements that query results must match exactly."""

import pytest

from duebook.catalog import QUERIES
from duebook.statements import has_statement
from tests.compare import fetch_sql_rows

SQL_QUERY_NAMES = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize(
    ("name", "column", "outcomes"),
    [
        ("assessed_months", "rule_no", 10),
        ("report_exclusions", "outcome", 8),
        ("monthly_arrears", "bucket", 9),
        ("instalment_settlement", "outcome", 5),
        ("payment_allocation", "kind", 4),
        ("grace_check_reconciliation", "finding", 4),
        ("chronic_defaulters", "payer_class", 4),
        ("refund_matching", "earlier_month", 3),
    ],
)
def test_edge_case_book_covers_every_outcome(odd_dir, name, column, outcomes):
    assert len({row[column] for row in fetch_sql_rows(name, odd_dir)}) == outcomes
