"""Test that ReportPeriod derives all report dates from the run date."""

from datetime import date

import pytest

from duebook import ReportPeriod


@pytest.mark.parametrize(
    ("run_date", "expected"),
    [
        ("2025-04-01", ("2025-02-28", "2025-03-31", "2025-04-05")),
        ("2025-04-30", ("2025-02-28", "2025-03-31", "2025-04-05")),
        ("2024-03-31", ("2024-01-31", "2024-02-29", "2024-03-05")),
        ("2025-01-15", ("2024-11-30", "2024-12-31", "2025-01-05")),
    ],
)
def test_run_date_resolves_to_previous_month(run_date, expected):
    period = ReportPeriod.for_run_date(date.fromisoformat(run_date))
    dates = (period.previous_month_end, period.month_end, period.grace_end)
    assert tuple(map(str, dates)) == expected


def test_rejects_date_that_is_not_month_end():
    with pytest.raises(ValueError, match="not the last day"):
        ReportPeriod(date(2024, 2, 28))


@pytest.mark.parametrize("grace_days", [-1, 0, 29])
def test_rejects_grace_end_outside_following_month(grace_days):
    with pytest.raises(ValueError, match="days of grace"):
        ReportPeriod(date(2025, 1, 31), grace_days)
