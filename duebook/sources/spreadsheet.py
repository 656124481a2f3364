"""Read and write spreadsheet-compatible CSV files that round-trip without data loss.

Quoting follows RFC 4180. Nulls are written as empty fields and empty strings as `""`.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The worksheet limit of 1,048,576 rows, minus one for the header.
MAX_WORKSHEET_RECORDS = 1_048_575

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # An explicit line separator stops the reader from normalising line endings inside values.
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, records_per_file: int = MAX_WORKSHEET_RECORDS
) -> None:
    """Overwrite the CSV export at `path` with `df`, with at most `records_per_file` rows per file."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=records_per_file
    )
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match `schema`."""
    # Empty fields always read as null, as do values equal to `nullValue`. Set it to a string that
    # never occurs in the data; the default would turn empty strings into nulls.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
