"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cache
from itertools import count
from pathlib import Path
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from duebook.session import temporary_settings
from duebook.storage import files
from duebook.storage.tables import store

# Writes a DataFrame to storage and reads it back, so that it is computed only once.
Materialiser = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files are not needed once a step is materialised, but Spark retains them by default.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path accessible to all executors. It is deleted when Python exits."""
    return files.join(_get_run_folder(spark, _get_shared_root(spark)), uuid4().hex)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, *parts: str
) -> str:
    """Return a job's folder under `output_dir`, or under a new scratch folder for a trial run."""
    return files.join(
        create_scratch_folder(spark) if output_dir is None else output_dir, *parts
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in shared storage to truncate the lineage and survive executor loss."""
    return store(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like `materialise` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark)
    table_ids = count()
    try:
        with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda rows: store(rows, files.join(folder, str(next(table_ids))))
    finally:
        fs, hadoop_path = files.resolve(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_run_folder(spark: SparkSession, root: str) -> str:
    """Return the unique folder under `root` that contains all of this run's scratch folders."""
    folder = files.join(root, f"duebook-{uuid4().hex}")
    fs, hadoop_path = files.resolve(spark, folder)

    @atexit.register
    def delete_run_folder() -> None:
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)

    return folder
