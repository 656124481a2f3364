"""Exact money arithmetic. Only ratios are floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
_CENT = Decimal("0.01")


def to_money(amount: Column) -> Column:
    """Cast `amount` to `MONEY_TYPE`, the output type of all derived monetary columns."""
    return amount.cast(MONEY_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with zero."""
    return F.coalesce(value, F.lit(0))


def to_cents(amount: Column | str) -> Column:
    """Convert `amount` to integer cents: as exact as decimal, but much faster to sum and divide."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to `MONEY_TYPE`."""
    return to_money(cents * _CENT)


def sum_money(amount: Column | str) -> Column:
    """Sum `amount` as `MONEY_TYPE`, returning null if there are no non-null values."""
    return from_cents(F.sum(to_cents(amount)))


def total(amount: Column | str) -> Column:
    """Sum `amount` as `MONEY_TYPE`, returning zero if there are no non-null values."""
    return coalesce_zero(sum_money(amount))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide `dividend` by `divisor` using exact integer division."""
    return F.call_function("div", dividend, divisor)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
