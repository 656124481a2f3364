"""Parser for the payment system's daily exports: unquoted CSV ledger rows with a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources.tables import DAILY_TRANSACTIONS

LEDGER_COLUMNS = tuple(DAILY_TRANSACTIONS.columns)
# Columns retained for a rejected line so that it can be located, fixed and resubmitted.
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "raw_line", "reject_reason")

# Expected format of each field. Years start at 1900; the cast rejects invalid calendar dates.
_DATE_PATTERN = "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_FIELD_PATTERNS = {
    "contract_number": "[0-9]{1,18}",
    "created_date": _DATE_PATTERN,
    "payment_date": _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "amount": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    "report_date": _DATE_PATTERN,
}
_REQUIRED_FIELDS = ("report_date",)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest into typed ledger columns and a `reject_reason`.

    The reason is `field_count` or the name of the first invalid field. Rejected lines have null
    ledger columns. Malformed input never raises. Supports both batch and streaming DataFrames.
    """
    fields = F.split("raw_line", ",")
    raw_values = {
        name: F.get(fields, index) for index, name in enumerate(LEDGER_COLUMNS)
    }
    parsed_struct = F.struct(
        *(
            _parse_field(name, raw_value).alias(name)
            for name, raw_value in raw_values.items()
        ),
        fields.alias("fields"),
    )
    reject_reasons = [F.when(F.size("fields") != len(LEDGER_COLUMNS), "field_count")]
    for index, name in enumerate(LEDGER_COLUMNS):
        expects_value = (
            F.lit(True) if name in _REQUIRED_FIELDS else F.get("fields", index) != ""
        )
        reject_reasons.append(F.when(expects_value & F.col(name).isNull(), name))
    is_valid = F.col("reject_reason").isNull()
    return (
        lines_df.filter(F.col("line_no") > 1)
        # Use a generator: with a plain projection, Spark would repeat the parsing in every filter.
        .select("*", F.inline(F.array(parsed_struct)))
        .withColumn("reject_reason", F.coalesce(*reject_reasons))
        .withColumns({name: F.when(is_valid, F.col(name)) for name in LEDGER_COLUMNS})
        .drop("fields")
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    """Cast a raw field to its declared type, returning null if it is empty or invalid."""
    is_well_formed = (
        raw_value.rlike(rf"\A{_FIELD_PATTERNS[name]}\z")
        if name in _FIELD_PATTERNS
        else raw_value != ""
    )
    return F.when(is_well_formed, raw_value).try_cast(DAILY_TRANSACTIONS.columns[name])


def get_accepted_payments(parsed_df: DataFrame) -> DataFrame:
    """Return the payments from valid lines, with their source line ID and file name."""
    valid_df = parsed_df.filter(F.col("reject_reason").isNull())
    return valid_df.select("line_id", "file_name", *LEDGER_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their reject reason."""
    return parsed_df.filter(F.col("reject_reason").isNotNull()).select(
        *QUARANTINE_COLUMNS
    )
