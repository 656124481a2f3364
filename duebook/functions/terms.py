"""Shared business definitions, written once as expressions over the source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook import labels
from duebook.period import MINOR_DELAY_DAYS


def is_lease() -> Column:
    """Return whether the row is a lease rather than an outright sale; null if `tenure` is null."""
    return F.col("tenure") != labels.OUTRIGHT_PLAN


def is_paid_off() -> Column:
    """Return whether the snapshot marks the account as paid off; false if the status is null."""
    return F.col("status").eqNullSafe(labels.PAID_OFF)


def is_lost() -> Column:
    """Return whether the snapshot marks the account as lost; false if the status is null."""
    return F.col("new_active_status").eqNullSafe(labels.LOST)


def is_repayment() -> Column:
    """Return whether the transaction repays instalments (not a down payment, fee or voucher)."""
    return F.col("payment_classification").isin(*labels.REPAYMENT_CLASSES)


def payment_day() -> Column:
    """Return the calendar date on which the transaction was paid."""
    return F.col("payment_date").cast("date")


def is_booked_late() -> Column:
    """Return whether the transaction was booked in a later calendar month than it was paid in."""
    return F.last_day(payment_day()) < F.col("report_date")


def classify_delay(days_past_due: Column) -> Column:
    """Map a payment's days past due to its collection status; null if the delay is null."""
    return (
        F.when(days_past_due <= 0, labels.ONTIME)
        .when(days_past_due <= MINOR_DELAY_DAYS, labels.MINOR_DELAY)
        .when(days_past_due > MINOR_DELAY_DAYS, labels.LATE_PAID)
    )
