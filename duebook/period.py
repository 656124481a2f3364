"""Reporting period dates for a monthly report, all derived from a single date."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

# A lease runs in fixed periods from its start date, not in calendar months.
PERIOD_DAYS = 30
# Payments in the first days of a month still settle the previous month's dues.
GRACE_DAYS = 5
# A delay of up to this many days is minor; a longer one is significant.
MINOR_DELAY_DAYS = 5


def end_of_month_before(day: date) -> date:
    """Return the last day of the calendar month before the one containing `day`."""
    return day.replace(day=1) - timedelta(days=1)


def is_month_end(day: date) -> bool:
    """Return whether `day` is the last day of its calendar month."""
    return day.day == monthrange(day.year, day.month)[1]


@dataclass(frozen=True)
class ReportPeriod:
    """A report month and its grace window. Jobs never read the clock, so runs are reproducible."""

    month_end: date
    grace_days: int = GRACE_DAYS

    def __post_init__(self) -> None:
        if not is_month_end(self.month_end):
            raise ValueError(f"{self.month_end} is not the last day of a month")
        if self.grace_days < 1 or end_of_month_before(self.grace_end) != self.month_end:
            raise ValueError(
                f"{self.grace_days} days of grace do not end in the following month"
            )

    @classmethod
    def for_run_date(cls, run_date: date) -> ReportPeriod:
        """Return the period for the last complete month before `run_date`."""
        return cls(end_of_month_before(run_date))

    @property
    def previous_month_end(self) -> date:
        return end_of_month_before(self.month_end)

    @property
    def grace_start(self) -> date:
        return self.month_end + timedelta(days=1)

    @property
    def grace_end(self) -> date:
        return self.month_end + timedelta(days=self.grace_days)

    @property
    def folder_name(self) -> str:
        """A directory name unique to this period, so that stored outputs do not collide."""
        return f"{self.month_end}_{self.grace_end}"


# Defaults for queries called without a date. The CLI always requires an explicit date.
DEFAULT_RUN_DATE = date(2025, 4, 9)
DEFAULT_PERIOD = ReportPeriod.for_run_date(DEFAULT_RUN_DATE)
