"""File helpers built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
from collections.abc import Iterable
from hashlib import sha256
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class DataFile(NamedTuple):
    """Metadata identifying one version of a file. A rewrite changes its modification time."""

    path: str
    size: int
    modified: int


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is not a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of the `<column>=<value>` subfolders of `folder`."""
    prefix = f"{column}="
    names = list_names(spark, folder)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Return a sorted list of the files Spark would read from `path`, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_df = files_df.select("path", "length", F.unix_millis("modificationTime"))
    return sorted(DataFile(*row) for row in metadata_df.collect())


def compute_fingerprint(data_files: Iterable[DataFile]) -> str:
    """Return a short hash of the file metadata, which changes whenever any of the files does."""
    return sha256(json.dumps(sorted(data_files)).encode()).hexdigest()[:24]


def write_json_metadata(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small metadata value to `path` as JSON."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read a `write_json_metadata` file, or return `default` if it is missing or incomplete."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return default
    stream = fs.open(hadoop_path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    except json.JSONDecodeError:
        return default
    finally:
        stream.close()


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
