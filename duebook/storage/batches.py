"""Parquet tables written in numbered batches, where any batch can be retried safely."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.functions.joins import join_null_safe
from duebook.storage import files, tables
from duebook.storage.scratch import cached

_log = logging.getLogger(__name__)

BATCH_ID_COLUMN = "batch_id"
# Number of batch folders that triggers a compaction.
FOLDERS_PER_COMPACTION = 16


def _with_batch_column(schema: StructType) -> StructType:
    return StructType(list(schema)).add(BATCH_ID_COLUMN, "long")


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with one `batches=<first>_<last>` folder per batch range.

    A long-running stream compacts the folders it wrote itself, `merged_folders` equal-length
    ranges at a time, so the folder count grows logarithmically with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    merged_folders: int = FOLDERS_PER_COMPACTION
    _written: list[tuple[int, int]] = field(
        default_factory=list, init=False, compare=False
    )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, overwriting any earlier attempt at this batch, which must be the latest."""
        batch_range = (batch_id, batch_id)
        self._write(
            df.selectExpr(*self.schema.names, f"{batch_id}L AS {BATCH_ID_COLUMN}"),
            batch_range,
        )
        # The latest batch may still be retried, so it is never compacted.
        if batch_range not in self._written:
            self._merge_own_folders()
            self._written.append(batch_range)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max((last for _, last in self._spans()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those `before` the latest, including `batch_id`."""
        return self._read(
            [
                batch_range
                for batch_range in self._spans()
                if before is None or batch_range[1] < before
            ]
        )

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self._read(self._spans()[-1:])

    def _merge_own_folders(self) -> None:
        while (
            len(recent_ranges := self._written[-self.merged_folders :])
            == self.merged_folders
        ):
            if len({last - first for first, last in recent_ranges}) > 1:
                return
            merged_range = (recent_ranges[0][0], recent_ranges[-1][1])
            self._write(
                self._read(recent_ranges).hint("rebalance", *self.partition_by),
                merged_range,
            )
            self._written[-self.merged_folders :] = [merged_range]
            for batch_range in recent_ranges:
                fs, hadoop_path = files.resolve(self.spark, self._folder(batch_range))
                fs.delete(hadoop_path, True)

    def _write(self, df: DataFrame, batch_range: tuple[int, int]) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        tables.write_table(df, self._folder(batch_range), self.partition_by)

    def _read(self, batch_ranges: list[tuple[int, int]]) -> DataFrame:
        schema = _with_batch_column(self.schema)
        if not batch_ranges:
            return tables.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ranges)).selectExpr(
            *schema.names
        )

    def _spans(self) -> list[tuple[int, int]]:
        """List committed batch ranges, skipping folders left behind by an interrupted compaction."""
        partition_values = files.list_partition_values(self.spark, self.path, "batches")
        all_ranges = [tuple(map(int, value.split("_"))) for value in partition_values]
        committed_ranges: list[tuple[int, int]] = []
        for batch_range in sorted(all_ranges, key=lambda r: (r[0], -r[1])):
            if committed_ranges and batch_range[1] <= committed_ranges[-1][1]:
                _log.warning(
                    "%s has been merged and should be removed",
                    self._folder(batch_range),
                )
            elif tables.is_complete(self.spark, self._folder(batch_range)):
                committed_ranges.append(batch_range)
        return committed_ranges

    def _folder(self, batch_range: tuple[int, int]) -> str:
        return files.join(self.path, "batches={}_{}".format(*batch_range))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only its own rows, to a new `generation=<g>/batch_id=<n>` folder (a layer), and
    becomes visible once that folder is committed. Write cost is therefore proportional to the size
    of the change, and a failed batch has no effect. Readers merge at most `generation_batches`
    layers: at that limit, a batch compacts the preceding layers into its own, stopping at one that
    is much larger. The first batch of a generation is a full snapshot, so the whole table is
    rewritten only when the accumulated changes are comparable to it in size.

    Attributes:
        view: Name of an optional view in the session catalog that exposes the current rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    generation_batches: int = FOLDERS_PER_COMPACTION
    view: str | None = None

    @classmethod
    def existing(cls, spark: SparkSession, path: str, key: Sequence[str]) -> KeyedTable:
        """Open the existing table at `path`, inferring the schema from its files."""
        table = cls(spark, path, StructType(), key)
        if not (layers := table._layers()):
            raise FileNotFoundError(f"there is no complete batch below {path}")
        base_df = spark.read.parquet(table._folder(layers[0], layers[0]))
        return replace(table, schema=base_df.schema)

    def batches(self) -> Iterator[int]:
        """Iterate over the IDs of the committed batches still in storage, latest first."""
        return (batch_id for _, batch_id in self._complete())

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return next(self.batches(), None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state after batch `as_of`."""
        layers = self._layers(as_of)
        if not layers:
            return tables.create_empty_df(self.spark, self.schema)
        base_df = tables.read_table(
            self.spark, self._folder(layers[0], layers[0]), self.schema
        )
        return (
            self._overlay(base_df, self._changes(layers, 1)) if layers[1:] else base_df
        )

    def upsert(
        self, df: DataFrame, batch_id: int, *, in_key_order: bool = False
    ) -> None:
        """Upsert `df` by key, skipping the write if this batch was already committed."""
        layers = self._layers()
        if not layers or batch_id > layers[-1]:
            df = df.selectExpr(*self.schema.names)
            num_retained = self._staying(layers)
            if num_retained < len(layers):
                compacted_df = (
                    self._changes(layers, num_retained) if num_retained else self.read()
                )
                df = self._overlay(compacted_df, df)
            self._write(df, [*layers[:num_retained], batch_id], in_key_order)
        self.publish()

    def replace_all(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the whole table with `df`. `batch_id` must be later than all existing IDs."""
        self._write(df.selectExpr(*self.schema.names), [batch_id], in_key_order=True)
        self.publish()

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `combine` to the union of `df` and the stored rows for its keys, then upsert.

        Files are sorted by key so that a small batch reads only the Parquet pages for its keys.
        """
        with cached(df):
            combined_df = df
            if self.last_batch() is not None:
                keys_df = df.select(*self.key).distinct()
                candidates_df = self.read().filter(
                    tables.build_pushdown_filter(keys_df)
                )
                existing_df = join_null_safe(
                    candidates_df, keys_df, self.key, "left_semi"
                )
                combined_df = df.unionByName(existing_df.selectExpr(*df.columns))
            self.upsert(combine(combined_df), batch_id, in_key_order=True)

    def publish(self) -> None:
        """Create or replace `view`, if configured, so that it exposes the current rows."""
        if not self.view or not (layers := self._layers()):
            return
        columns = ", ".join(self.schema.names)
        union_sql = " UNION ALL ".join(
            f"SELECT {columns}, {layer}L AS {BATCH_ID_COLUMN} FROM parquet.`{self._folder(layers[0], layer)}`"
            for layer in layers
        )
        is_current = f"{BATCH_ID_COLUMN} = max({BATCH_ID_COLUMN}) OVER (PARTITION BY {', '.join(self.key)})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {columns} "
            f"FROM (SELECT *, {is_current} AS _is_current FROM ({union_sql})) WHERE _is_current"
        )

    def _write(self, df: DataFrame, layers: list[int], in_key_order: bool) -> None:
        if in_key_order:
            df = df.orderBy(*self.key)
        files.write_json_metadata(self.spark, self._note(layers[0], layers[-1]), layers)
        tables.write_table(df, self._folder(layers[0], layers[-1]))

    def _staying(self, layers: list[int]) -> int:
        """Return how many of the oldest layers the next batch retains without compacting."""
        if len(layers) < self.generation_batches:
            return len(layers)
        sizes = [
            files.get_folder_size(self.spark, self._folder(layers[0], layer))
            for layer in layers
        ]
        num_retained = len(layers) - 1
        while num_retained and sizes[num_retained - 1] <= 2 * sum(sizes[num_retained:]):
            num_retained -= 1
        return num_retained

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys_df = changes_df.select(*self.key).distinct()
        return join_null_safe(base_df, keys_df, self.key, "left_anti").union(changes_df)

    def _changes(self, layers: list[int], start: int) -> DataFrame:
        """Read `layers[start:]`, keeping each key's rows from the latest layer that contains it."""
        reader = self.spark.read.schema(_with_batch_column(self.schema))
        folders = (self._folder(layers[0], layer) for layer in layers[start:])
        changes_df = reader.option("basePath", self.path).parquet(*folders)
        latest_batch_df = changes_df.groupBy(*self.key).agg(
            F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )
        current_df = join_null_safe(
            changes_df, latest_batch_df, latest_batch_df.columns, "left_semi"
        )
        return current_df.selectExpr(*self.schema.names)

    def _layers(self, as_of: int | None = None) -> list[int]:
        """Return the batch IDs of the table's layers. The first is also the generation number."""
        for generation, batch_id in self._complete():
            if as_of is None or batch_id <= as_of:
                manifest = files.read_json_metadata(
                    self.spark, self._note(generation, batch_id)
                )
                return manifest or sorted(
                    n for n in self.batches() if generation <= n <= batch_id
                )
        return []

    def _complete(self) -> Iterator[tuple[int, int]]:
        for generation in self._numbers(self.path, "generation"):
            for batch_id in self._numbers(
                files.join(self.path, f"generation={generation}"), BATCH_ID_COLUMN
            ):
                if tables.is_complete(self.spark, self._folder(generation, batch_id)):
                    yield generation, batch_id

    def _numbers(self, folder: str, column: str) -> list[int]:
        return sorted(
            map(int, files.list_partition_values(self.spark, folder, column)),
            reverse=True,
        )

    def _folder(self, generation: int, batch_id: int) -> str:
        return files.join(
            self.path, f"generation={generation}", f"{BATCH_ID_COLUMN}={batch_id}"
        )

    def _note(self, generation: int, batch_id: int) -> str:
        return files.join(
            self.path, f"generation={generation}", "_layers", f"{batch_id}.json"
        )
