"""Views of the contract register and of the list of forgiven contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.terms import is_lease
from duebook.period import ReportPeriod


def get_lease_entries(contract_base: DataFrame) -> DataFrame:
    """Return each distinct lease entry (customer, agent, location) with its `listed_from` date."""
    return (
        contract_base.filter(is_lease())
        .groupBy(
            "contract_number",
            F.col("current_tm").alias("tm_name"),
            "current_agent_id",
            F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
            "customer_state",
            "customer_district",
            "agent_district",
        )
        .agg(F.min("created_date").alias("listed_from"))
    )


def build_contract_directory(
    contract_base: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the distinct entries of leases opened on or before the month end."""
    opened_contracts = contract_base.filter(F.col("created_date") <= period.month_end)
    return get_lease_entries(opened_contracts).drop("listed_from")


def get_lease_open_dates(contract_base: DataFrame) -> DataFrame:
    """Return one row per lease with its earliest `created_date` as `opened_on`."""
    return (
        contract_base.filter(is_lease())
        .groupBy("contract_number")
        .agg(F.min("created_date").alias("opened_on"))
    )


def get_incentive_leases(contract_base: DataFrame, period: ReportPeriod) -> DataFrame:
    """Return the contract number and start date of leases opened before the report month.

    Payments on these leases count towards the incentive. The result may contain duplicates.
    """
    opened_before_month = F.col("created_date") <= period.previous_month_end
    return contract_base.filter(is_lease() & opened_before_month).select(
        "contract_number", "created_date"
    )


def with_registered(
    rows: DataFrame, contract_base: DataFrame, attribute: str
) -> DataFrame:
    """Add one attribute from the register without duplicating or dropping `rows`.

    Conflicting entries for a contract resolve to the minimum value; unmatched contracts get null.
    """
    attribute_lookup = contract_base.groupBy("contract_number").agg(
        F.min(attribute).alias(attribute)
    )
    return rows.join(attribute_lookup, "contract_number", "left")


def with_forgiveness(rows: DataFrame, forgiven_contracts: DataFrame) -> DataFrame:
    """Add `forgiven` and `new_anniversary_date`, with one row per distinct revised anniversary."""
    revisions = forgiven_contracts.select(
        F.col("contractnumber").alias("contract_number"),
        F.lit(True).alias("forgiven"),
        "new_anniversary_date",
    ).distinct()
    return rows.join(revisions, "contract_number", "left").withColumn(
        "forgiven", F.col("forgiven").isNotNull()
    )
