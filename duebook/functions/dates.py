"""Helpers for calendar months and 30-day lease periods, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from duebook.period import PERIOD_DAYS


def previous_month_end(day: Column | str) -> Column:
    """Return the last day of the month before `day`."""
    return F.last_day(F.add_months(day, -1))


def next_month_end(day: Column | str) -> Column:
    """Return the last day of the month after `day`."""
    return F.last_day(F.add_months(day, 1))


def month_index(day: Column | str) -> Column:
    """Return a sequential index for the calendar month of `day`."""
    return F.year(day) * 12 + F.month(day)


def hour_index(timestamp: Column) -> Column:
    """Return a sequential index for the hour of a timestamp without time zone."""
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def periods_elapsed(start: Column | str, day: Column | str) -> Column:
    """Return the lease periods from `start` to `day`, rounded down (negative before `start`)."""
    return F.floor(F.datediff(day, start) / PERIOD_DAYS).cast("int")


def periods_started(start: Column | str, day: Column | str) -> Column:
    """Return the number of periods started as of `day` for a lease beginning on `start`."""
    return periods_elapsed(start, day) + 1


def add_periods(start: Column | str, periods: Column | int) -> Column:
    """Return the date `periods` lease periods after `start`."""
    return F.date_add(start, periods * PERIOD_DAYS)


def at_month_end(value_col: str, month_offset: int, per: str) -> Column:
    """Return `value_col` at the month end `month_offset` months from `report_date`, by key `per`.

    Unlike lag and lead, this returns null for a missing month instead of skipping over it. Expects
    one row per (`per`, `report_date`), so the window size is bounded by the number of dates.
    """
    offset_window = (
        Window.partitionBy(per)
        .orderBy(month_index("report_date"))
        .rangeBetween(month_offset, month_offset)
    )
    is_month_end = F.col("report_date") == F.last_day("report_date")
    return F.max(F.when(is_month_end, F.col(value_col))).over(offset_window)
