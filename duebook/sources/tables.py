"""Source table definitions and their declared schemas.

A data directory stores each table as `<name>.parquet`: a single file, a directory of files, or a
directory partitioned by `report_date`. Pass `catalog:<database>` instead of a directory to read
the tables by name from a database in the session catalog.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.storage import files
from duebook.storage.named import parse_database_name


class SourceError(ValueError):
    """Raised when a source is missing, is malformed, or lacks the data a job requires."""


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition: its name, column types and contract number column."""

    name: str
    columns: Mapping[str, str]
    contract_column: str | None = "contract_number"

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    @property
    def is_monthly(self) -> bool:
        return "report_date" in self.columns

    def path(self, data_dir: str) -> str:
        if parse_database_name(data_dir):
            raise SourceError(
                f"this job follows the files of {self.name}, so it needs a folder"
            )
        return files.join(data_dir, f"{self.name}.parquet")

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        if database := parse_database_name(data_dir):
            return spark.catalog.tableExists(f"{database}.{self.name}")
        return files.exists(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with exactly its declared columns."""
        self._require(spark, data_dir)
        if database := parse_database_name(data_dir):
            return self.conform(spark.table(f"{database}.{self.name}"))
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .selectExpr(*self.columns)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame from another source, such as a catalog or JDBC, to the declared schema."""
        cast_columns = (
            F.col(column).cast(dtype).alias(column)
            for column, dtype in self.columns.items()
        )
        return df.select(*cast_columns)

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        self._require(spark, data_dir)
        stream_df = stream_files(
            spark, self.path(data_dir), self.schema, files_per_batch
        )
        return stream_df.selectExpr(*self.columns)

    def _require(self, spark: SparkSession, data_dir: str) -> None:
        if not self.exists(spark, data_dir):
            raise SourceError(f"{self.name} is missing from {data_dir}")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet file at `path`, or all existing and newly arriving files under it."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


# Month-end snapshots of every account.
ACTIVITY_LOG = SourceTable(
    "activity_log",
    {
        "contract_number": "bigint",
        "client_number": "bigint",
        "created_date": "date",
        "system_id": "string",
        "full_initial_payment": "decimal(12,2)",
        "monthly_payment": "decimal(12,2)",
        "upfront_days": "int",
        "tenure": "string",
        "ltoperiod": "int",
        "paidperiod": "int",
        "status": "string",
        "new_active_status": "string",
        "total_days_activated": "int",
        "last_status_update": "timestamp_ntz",
        "next_status_update": "timestamp_ntz",
        "days_deficit": "int",
        "lto_exit_date": "date",
        "report_date": "date",
    },
)

# Contract master data: current state only, with no history.
CONTRACT_BASE = SourceTable(
    "contract_base",
    {
        "contract_number": "bigint",
        "current_tm": "string",
        "current_agent_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "customer_state": "string",
        "customer_district": "string",
        "agent_district": "string",
        "tenure": "string",
        "created_date": "date",
    },
)

# Payment ledger: one row per payment, no primary key. report_date is the end of the booking month.
DAILY_TRANSACTIONS = SourceTable(
    "daily_transactions",
    {
        "contract_number": "bigint",
        "created_date": "date",
        "payment_date": "timestamp_ntz",
        "amount": "decimal(12,2)",
        "payment_classification": "string",
        "report_date": "date",
    },
)

# Contracts that were allowed to start a new cycle without clearing their arrears.
FORGIVEN_CONTRACTS = SourceTable(
    "forgiven_contracts",
    {"contractnumber": "bigint", "new_anniversary_date": "date"},
    contract_column="contractnumber",
)

# The payment state captured during the report month's grace window.
DEFAULTERS_CHECK = SourceTable(
    "defaulters_check",
    {"contract_number": "bigint", "paidperiod": "int", "payment_date": "date"},
)

# Snapshots of `defaulters_check` for earlier report months. Some months are missing.
DEFAULTERS_CHECK_ARCHIVE = SourceTable(
    "defaulters_check_archive", {**DEFAULTERS_CHECK.columns, "report_date": "date"}
)

# Repossessed units. Many were returned before a snapshot could record the repossession.
REPOSSESSIONS = SourceTable(
    "repossessions",
    {"contract_number": "bigint", "system_id": "string", "repossessed_date": "date"},
)

# The raw lines of the payment system's daily exports.
PAYMENT_FILES = SourceTable(
    "payment_files",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    contract_column=None,
)

# All source tables of the ageing report.
REPORT_SOURCES = (
    ACTIVITY_LOG,
    CONTRACT_BASE,
    DAILY_TRANSACTIONS,
    FORGIVEN_CONTRACTS,
    DEFAULTERS_CHECK,
)


@dataclass(frozen=True)
class Book:
    """The four tables that describe the lease book up to a month end."""

    activity_log: DataFrame
    contract_base: DataFrame
    daily_transactions: DataFrame
    forgiven_contracts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Book:
        return cls(
            ACTIVITY_LOG.read(spark, data_dir),
            CONTRACT_BASE.read(spark, data_dir),
            DAILY_TRANSACTIONS.read(spark, data_dir),
            FORGIVEN_CONTRACTS.read(spark, data_dir),
        )
