"""Jobs that maintain the tables queried by dashboards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import dashboard
from duebook.operators.base_table import build_base_table
from duebook.operators.dashboard import DIMENSIONS, MEASURES
from duebook.operators.snapshots import filter_by_report_dates
from duebook.period import DEFAULT_PERIOD, ReportPeriod
from duebook.plans.history import ageing_by_month
from duebook.sources import ACTIVITY_LOG, DEFAULTERS_CHECK_ARCHIVE, REPORT_SOURCES, Book
from duebook.storage import files, named, tables
from duebook.storage.batches import BATCH_ID_COLUMN, AppendTable
from duebook.storage.scratch import materialise, resolve_output_folder


def ageing_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the last two months as catalog tables and return each contract's current standing.

    Source tables in `data_dir` are registered in `database` unless a table of the same name already
    exists there. All subsequent reads and writes go through the catalog. `database` defaults to a
    new scratch database for a trial run.
    """
    database = database or named.create_scratch_database(spark)
    for table in (*REPORT_SOURCES, DEFAULTERS_CHECK_ARCHIVE):
        if table.exists(spark, data_dir) and not table.exists(
            spark, named.CATALOG_PREFIX + database
        ):
            named.register_table(
                spark, f"{database}.{table.name}", table.path(data_dir)
            )
    for month_end in (period.previous_month_end, period.month_end):
        publish_month(spark, database, database, month_end, period)
    return spark.table(f"{database}.contract_standing")


def publish_month(
    spark: SparkSession,
    sources: str,
    target: str,
    month_end: date,
    latest: ReportPeriod,
) -> None:
    """Publish one month from the `sources` database to the `target` database.

    Overwrites the month's partition of `incentive_base` and `ageing_history`, then recomputes
    `contract_standing` from all published months. This is idempotent, and months can be published
    in any order. `defaulters_check` is assumed to cover the `latest` period.
    """
    source_location = named.CATALOG_PREFIX + sources
    base_df = build_base_table(
        Book.read(spark, source_location), ReportPeriod(month_end, latest.grace_days)
    )
    base_df = named.overwrite_month_partition(
        base_df, f"{target}.incentive_base", month_end
    )
    ageing_df = ageing_by_month(
        spark, source_location, latest, [month_end], base_df
    ).drop("report_date")
    named.overwrite_month_partition(ageing_df, f"{target}.ageing_history", month_end)
    standings_df = dashboard.get_latest_standings(
        spark.table(f"{target}.ageing_history")
    )
    named.overwrite_table(standings_df, f"{target}.contract_standing")


def dashboard_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
    period: ReportPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Load the ageing history, or only `months`, into fact and dimension tables under `dashboard`.

    Closed months are loaded first, so a later failure does not require reloading them. Returns all
    stored facts joined to their dimensions.
    """
    output_path = resolve_output_folder(spark, output_dir, "dashboard")
    ageing_df = ageing_by_month(spark, data_dir, period, months, in_place=True)
    totals_df = materialise(dashboard.aggregate_facts(ageing_df))
    if months is None:
        months = tables.collect_report_dates(ACTIVITY_LOG.read(spark, data_dir))
    dimensions = [
        AppendTable(
            spark,
            files.join(output_path, key.removesuffix("_key")),
            totals_df[key, *attributes].schema,
        )
        for key, attributes in DIMENSIONS.items()
    ]
    facts_df = totals_df.select("report_date", *DIMENSIONS, *MEASURES)
    facts_path = files.join(output_path, "facts")
    closed_months = {month for month in months if month <= period.previous_month_end}
    for batch_months in (closed_months, set(months) - closed_months):
        # Load dimensions before facts to preserve referential integrity.
        for dimension in dimensions:
            _append_new_dimension_rows(
                dimension, filter_by_report_dates(totals_df, *batch_months)
            )
        tables.store_months(
            facts_df.hint("rebalance", "report_date"), facts_path, batch_months
        )

    result_df = tables.read_table(spark, facts_path, facts_df.schema)
    for key, dimension in zip(DIMENSIONS, dimensions):
        result_df = result_df.join(dimension.read().drop(BATCH_ID_COLUMN), key)
    return result_df.select(*totals_df.columns)


def _append_new_dimension_rows(dimension: AppendTable, totals_df: DataFrame) -> None:
    columns = dimension.schema.names
    last_batch_id = dimension.last_batch()
    existing_df = dimension.read().drop(BATCH_ID_COLUMN)
    incoming_df = totals_df.select(*columns).distinct()
    if (
        not existing_df.union(incoming_df)
        .distinct()
        .groupBy(columns[0])
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise RuntimeError(
            f"two different rows of {dimension.path} would get the same key"
        )
    dimension.append(
        incoming_df.join(existing_df, columns[0], "left_anti"),
        0 if last_batch_id is None else last_batch_id + 1,
    )
