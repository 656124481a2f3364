"""Monthly business rules for a contract's amounts due, amounts paid and collection status.

Each rule derives new columns for a contract-month record and takes its dates from the record's own
`report_date`, so the same rules apply to a single month and to the full history. Nulls are never
replaced by zero: a condition on a null does not match, and an amount derived from one stays null.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import labels
from duebook.functions.dates import (
    add_periods,
    periods_started,
    periods_elapsed,
    previous_month_end,
)
from duebook.functions.money import to_money
from duebook.functions.terms import classify_delay

# Sentinel value in collection_interval for an on-time contract, which has no delay to measure.
NO_DELAY_MARKER = -99

Columns = dict[str, Column]


class _PaymentPosition:
    """Conditions comparing periods paid with periods due at the start and end of the month."""

    def __init__(self) -> None:
        self.paid_before = F.col("previous_paidperiod")
        self.due_before = F.col("prev_exp_pp")
        self.paid = F.col("paidperiod")
        self.due = F.col("expected_paidperiod")

    @property
    def opened_behind(self) -> Column:
        return self.paid_before < self.due_before

    @property
    def opened_ahead(self) -> Column:
        return self.paid_before > self.due_before

    @property
    def prepaid(self) -> Column:
        """Whether all periods due by month end were paid before the month began."""
        return self.paid_before >= self.due

    @property
    def caught_up(self) -> Column:
        return self.paid >= self.due

    @property
    def behind(self) -> Column:
        return self.paid < self.due

    @property
    def term_complete(self) -> Column:
        return self.paid == F.col("ltoperiod")

    @property
    def due_twice(self) -> Column:
        """Whether two 30-day periods began within this calendar month."""
        return self.due - self.due_before > 1


def payment_delay() -> Column:
    """Return the days from the due date to the payment date used to classify the month."""
    return F.datediff("payment_date", "exp_payment_date")


def _expected_periods() -> Columns:
    """Compute the periods due at both month ends and how far ahead or behind the contract is.

    Periods due are capped at the lease term. Periods ahead or behind are measured against the
    uncapped count, so an unfinished lease keeps falling behind after its term.
    """
    uncapped_due = F.col("raw_expected")
    term = F.col("ltoperiod")
    paid = F.col("paidperiod")

    def cap_at_term(periods: Column) -> Column:
        return F.when(periods > term, term).otherwise(periods)

    due = cap_at_term(uncapped_due)
    fully_paid = paid >= term
    up_to_date = (paid == term) | (paid >= due)
    return {
        "expected_paidperiod": due,
        "prev_exp_pp": cap_at_term(
            periods_started("entry_date", previous_month_end("report_date"))
        ),
        "advanced_status": F.when(fully_paid & (uncapped_due > term), 0).otherwise(
            paid - uncapped_due
        ),
        "owed_period": F.when(fully_paid, 0).otherwise(uncapped_due - paid),
        "payment_status": F.when(up_to_date, labels.UP_TO_DATE).otherwise(
            labels.BEHIND
        ),
    }


def _due_dates() -> Columns:
    """Compute the current and next due dates and the payment date used to classify the month.

    A forgiven contract's billing cycle runs from its revised anniversary. Any other contract that
    has paid its full term has no cycles left and uses its planned exit date as the due date.
    """
    forgiven = F.col("forgiven")
    exit_date = F.col("lto_exit_date")
    anchor_date = F.when(forgiven, F.col("new_anniversary_date")).otherwise(
        F.col("entry_date")
    )
    cycle_start = add_periods(anchor_date, periods_elapsed(anchor_date, "report_date"))
    billing_ended = ~forgiven & _PaymentPosition().term_complete
    next_due_date = F.when(billing_ended, exit_date).otherwise(
        add_periods(cycle_start, 1)
    )
    return {
        "exp_payment_date": F.when(billing_ended, exit_date).otherwise(cycle_start),
        "next_exp_payment_date": next_due_date,
        "payment_date": F.coalesce("min_payment_date", "last_payment_date"),
    }


def _payment_status_rules() -> list[tuple[str, Column]]:
    """Return (status, condition) pairs. Order matters: a rule's position is its published number."""
    position = _PaymentPosition()
    paid_on, due_on, exit_date = map(
        F.col, ("payment_date", "exp_payment_date", "lto_exit_date")
    )
    paid_off = (F.col("status") == labels.PAID_OFF) & position.term_complete
    out_of_service = (F.col("status") != labels.PAID_OFF) & (F.col("days_deficit") <= 0)
    paid_in_earlier_month = F.col("previous_payment_date") > F.col("entry_date")
    paid_late_in_month = (F.col("payment_count") > 0) & (paid_on > due_on)
    expired_before_month = F.col("next_status_update") <= previous_month_end(
        "report_date"
    )
    on_revised_cycle = F.col("forgiven") & (
        F.col("next_exp_payment_date") > F.col("report_date")
    )
    return [
        (labels.ONTIME_REPAYMENT, position.caught_up & (paid_on <= due_on)),
        (labels.ONTIME_REPAYMENT, position.caught_up & paid_in_earlier_month),
        (labels.ONTIME_REPAYMENT, position.prepaid),
        (labels.ONTIME_REPAYMENT, paid_off & (paid_on <= exit_date)),
        (labels.DELAYED_REPAYMENT, paid_off & (paid_on > exit_date)),
        (labels.DELAYED_REPAYMENT, position.caught_up & paid_late_in_month),
        # These two rules come first so that a forgiven contract that has stopped paying does not
        # match the more lenient rule below.
        (labels.DEFAULTER, out_of_service & position.behind & expired_before_month),
        (labels.DEFAULTER, out_of_service & (paid_on < due_on)),
        (labels.REVISED_ANNIVERSARY, on_revised_cycle & position.behind),
        (labels.DEFAULTER, F.lit(True)),
    ]


def _payment_status() -> Columns:
    """Compute the first matching rule's number and status, and the next expected payment date."""
    statuses, conditions = zip(*_payment_status_rules())
    rule_no = F.coalesce(
        *(F.when(condition, number) for number, condition in enumerate(conditions, 1))
    )
    return {
        "rule_no": rule_no,
        "current_payment_status": F.element_at(F.lit(list(statuses)), rule_no),
        "next_payment_date": F.coalesce("next_exp_payment_date", "next_status_update"),
    }


def _advance_amounts() -> Columns:
    """Compute the total paid in advance and the portion added this month."""
    position = _PaymentPosition()
    instalment = F.col("monthly_payment")
    periods_gained = position.paid - position.paid_before
    periods_ahead = position.paid - position.due
    advance_extended = position.opened_ahead & (periods_gained > 0)
    advance_exhausted = position.due_twice & (periods_ahead <= 0)
    new_advance_periods = (
        F.when(advance_extended, F.when(advance_exhausted, 0).otherwise(periods_gained))
        .when((periods_gained == 0) | position.behind, 0)
        .otherwise(periods_ahead)
    )
    return {
        "total_advance": to_money(
            F.when(periods_ahead > 0, F.col("advanced_status") * instalment).otherwise(
                0
            )
        ),
        "cur_advance_count": new_advance_periods,
        "current_for_advance": to_money(new_advance_periods * instalment),
    }


def _collection_split() -> Columns:
    """Split collections into the current instalment, a prepaid instalment and recovered arrears."""
    position = _PaymentPosition()
    instalment = F.col("monthly_payment")
    payment_count = F.col("payment_count")
    up_to_date = F.col("payment_status") == labels.UP_TO_DATE
    first_of_two_prepaid = position.due_twice & position.opened_ahead & up_to_date
    opening_arrears = (position.due_before - position.paid_before) * instalment

    current_amount = F.when(position.prepaid, 0).when(
        up_to_date & (payment_count > 0), instalment
    )
    prepaid_amount = F.when(position.prepaid | first_of_two_prepaid, instalment)
    recovered_arrears = (
        F.when(position.opened_behind & position.caught_up, opening_arrears)
        .when(
            position.due_twice & ~up_to_date & (payment_count > 0),
            payment_count * instalment,
        )
        .when(position.opened_behind & position.behind, F.col("total_charged_amount"))
    )
    return {
        "curr_month_collection": to_money(current_amount.otherwise(0)),
        "prev_collection_curr_month": to_money(prepaid_amount.otherwise(0)),
        "overdue_payment": to_money(recovered_arrears.otherwise(0)),
    }


def _incentive() -> Columns:
    """Compute the portion of collections on which the collecting partner earns an incentive.

    A single payment counts as one instalment regardless of its amount. Multiple payments are capped
    at the amount collected when that is less than the instalments credited.
    """
    payment_count = F.col("payment_count")
    collected = F.col("total_charged_amount")
    credited = F.col("overdue_payment") + F.col("curr_month_collection")
    eligible_amount = (
        F.when(payment_count == 1, F.col("monthly_payment"))
        .when((payment_count > 1) & (collected < credited), collected)
        .otherwise(credited + F.col("prev_collection_curr_month"))
    )
    return {"total_incentive_collection": to_money(eligible_amount)}


def _collection_status() -> Columns:
    """Grade the month by days of delay, falling back to the payment status if no grade matches."""
    status = F.col("current_payment_status")
    periods_ahead = F.col("advanced_status")
    delay = payment_delay()
    on_time = status == labels.ONTIME_REPAYMENT
    delayed = status == labels.DELAYED_REPAYMENT
    interval = (
        F.when(on_time, NO_DELAY_MARKER)
        .when(delayed, delay)
        .otherwise(F.abs("days_deficit"))
    )
    grade = (
        F.when((interval == NO_DELAY_MARKER) & (periods_ahead > 0), labels.ONTIME)
        .when(
            (on_time & (periods_ahead == 0)) | (delayed & (delay > 0)),
            classify_delay(delay),
        )
        .when(delayed & (delay < 0), labels.LATE_PAID)
        .when(status == labels.DEFAULTER, labels.UNPAID)
    )
    return {
        "collection_interval": interval,
        "monthly_collection_status": F.coalesce(grade, status),
    }


# Rules are grouped into layers, each using only columns from earlier layers. They are cached because
# they do not depend on the session or month and take thousands of JVM calls to build.
@cache
def _classification_layers() -> tuple[Columns, ...]:
    return _expected_periods() | _due_dates(), _payment_status()


@cache
def _valuation_layers() -> tuple[Columns, ...]:
    return _advance_amounts() | _collection_split() | _collection_status(), _incentive()


def _apply_layers(layers: tuple[Columns, ...], records: DataFrame) -> DataFrame:
    return reduce(lambda df, layer: df.withColumns(layer), layers, records)


def classify(records: DataFrame) -> DataFrame:
    """Add the periods due, due dates and payment status (such as on time, delayed or in default)."""
    return _apply_layers(_classification_layers(), records)


def with_payment_status(classified_records: DataFrame) -> DataFrame:
    """Recompute the payment status, leaving the periods due and due dates unchanged."""
    return _apply_layers(_classification_layers()[-1:], classified_records)


def value(classified_records: DataFrame) -> DataFrame:
    """Add the month's advance, collection and incentive amounts and its collection status."""
    return _apply_layers(_valuation_layers(), classified_records)
