"""Exact deduplication of a growing corpus, using Structured Streaming with on-disk keyed state.

Texts are duplicates if they are identical after removing all ASCII whitespace. For each digest,
non-expiring RocksDB state stores the id of the retained row and a locator for its content (file
path and row index). Digests can collide, so whenever a row's digest matches that of a retained row,
both texts are fetched by locator and compared in full.

Only built-in Spark functions are used, and text is shuffled or stored only for digest matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from duebook.llm.selection import anti_join, bloom_prefilter
from duebook.session import ROCKSDB_STATE_SETTINGS, temporary_settings
from duebook.sources.tables import stream_files
from duebook.storage import files, tables
from duebook.storage.scratch import materialise, create_scratch_folder, working_tables

_STATE_STORE_CONFIG = {
    **ROCKSDB_STATE_SETTINGS,
    # Without these, each partition's store preallocates megabytes of disk and stays open after
    # the run.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# Share one fixed-size cache across an executor's state stores, unless the session overrides this.
# A per-store cache would stay in off-heap memory even after the store is closed.
_STATE_STORE_MEMORY_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
}
# Prune by file path when at most this many files have digest matches; otherwise scan all files.
_MAX_LISTED_FILES = 10_000


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files at `source`. Files may be added but must not be modified.

    Among duplicates, the row with the most code points is retained. Ties are broken by smallest
    `doc_id` (nulls last), then by position in the files, so exactly one of several identical rows
    is retained. Null text is treated as empty, and long texts are compared in full.

    Attributes:
        folder: Directory where state and logs persist between runs.
        digest_bytes: Number of SHA-256 bytes used as the state key. Does not affect results.
    """

    spark: SparkSession
    source: str
    schema: StructType | str
    folder: str
    digest_bytes: int = 16

    @classmethod
    def over(cls, docs: DataFrame) -> DedupStream:
        """Create a stream over `docs`, writing it out first unless it is a plain Parquet scan."""
        spark = docs.sparkSession
        folder = create_scratch_folder(docs.sparkSession)
        if (source := _get_parquet_source_path(docs)) is None:
            tables.write_table(docs, source := files.join(folder, "documents"))
        return cls(spark, source, docs.schema, folder)

    def catch_up(self, files_per_batch: int | None = None) -> DedupStream:
        """Ingest new source files. After a failure, call it again to resume."""
        new_rows = stream_files(self.spark, self.source, self.schema, files_per_batch)
        fingerprints = self._fingerprints(new_rows)
        log_path = self._path("arrivals")
        self._run(
            fingerprints.writeStream.format("parquet").option("path", log_path),
            "arrivals",
        )
        state = _aggregate_duplicate_groups(
            stream_files(self.spark, log_path, fingerprints.schema), self._digest()
        )
        memory_config = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_MEMORY_CONFIG.items()
        }
        with temporary_settings(self.spark, _STATE_STORE_CONFIG | memory_config):
            self._run(state.writeStream.outputMode("update").format("noop"), "state")
            tables.write_table(
                self._state().filter("group_size > 1"), self._path("groups")
            )
        self._check_new_hits()
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication result for every row ingested so far.

        Columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `locator`.
        """
        rows = self._arrivals()
        groups = self._shared_digests()
        mismatches = self._checks().filter(~F.col("same"))
        if mismatches.isEmpty():
            return _mark_duplicates(rows.join(groups, "digest", "left"))
        # Remove hash collisions (same digest as the retained row, different text) from their
        # group and regroup them by text.
        collisions = self._hits().join(mismatches, ["locator", "original"], "left_semi")
        collisions = collisions.drop("keeper", "group_size")
        collisions = materialise(
            collisions.join(self._texts(collisions.select("locator")), "locator")
        )
        adjusted_groups = groups.join(
            collisions.groupBy("digest").count(), "digest", "left"
        ).withColumn("group_size", F.col("group_size") - F.coalesce("count", F.lit(0)))
        remaining = rows.join(collisions, "locator", "left_anti").join(
            adjusted_groups, "digest", "left"
        )
        return _mark_duplicates(remaining).union(
            _mark_duplicates(
                collisions.join(
                    _aggregate_duplicate_groups(collisions, F.col("text")), "text"
                )
            )
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the duplicates found so far."""
        duplicate_locators = materialise(
            self.decisions().filter(~F.col("kept")).select("locator")
        )
        rows = self._source()
        return anti_join(rows, _row_locator(rows), duplicate_locators)

    def _check_new_hits(self) -> None:
        """Compare each digest match's text with the retained row's, skipping checked pairs."""
        with working_tables(self.spark) as persist:
            pair_cols = ["locator", "original"]
            new_pairs = persist(
                self._hits()
                .select(*pair_cols)
                .join(self._checks(), pair_cols, "left_anti")
            )
            texts = persist(
                self._texts(
                    new_pairs.select(F.explode(F.array(*pair_cols)).alias("locator"))
                )
            )
            text_pairs = new_pairs.join(texts, "locator").join(
                texts.toDF("original", "other"), "original"
            )
            checks = text_pairs.select(
                *pair_cols, (F.col("text") == F.col("other")).alias("same")
            )
            checks.write.mode("append").parquet(self._path("checks"))

    def _texts(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised `text` for each `locator`, plus any Bloom filter false positives."""
        rows = self._source()
        locator = _row_locator(rows)
        file_rows = (
            locators.select("locator.file")
            .distinct()
            .orderBy("file")
            .take(_MAX_LISTED_FILES + 1)
        )
        if len(file_rows) <= _MAX_LISTED_FILES:
            rows = rows.filter(locator.file.isin([row.file for row in file_rows]))
        candidates = bloom_prefilter(rows, locator, locators)
        return candidates.select(
            locator.alias("locator"), _normalised_text().alias("text")
        )

    def _fingerprints(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            F.unhex(F.sha2(_normalised_text(), 256)).alias("sha256"),
            _row_locator(rows).alias("locator"),
        )

    def _digest(self) -> Column:
        return F.substring("sha256", 1, self.digest_bytes).alias("digest")

    def _source(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _arrivals(self) -> DataFrame:
        fingerprints = self._table("arrivals", like=self._fingerprints(self._source()))
        return fingerprints.select("*", self._digest())

    def _state(self) -> DataFrame:
        checkpoint_path = self._path("checkpoints", "state")
        if not files.exists(self.spark, files.join(checkpoint_path, "state")):
            return self._shared_digests()
        entries = self.spark.read.format("statestore").load(checkpoint_path)
        return entries.select("key.*", "value.*").toDF("digest", "keeper", "group_size")

    def _shared_digests(self) -> DataFrame:
        return self._table(
            "groups",
            like=_aggregate_duplicate_groups(self._arrivals(), F.col("digest")),
        )

    def _hits(self) -> DataFrame:
        """Return rows that share a digest with a different, retained row, located by `original`."""
        rows = self._arrivals().join(self._shared_digests(), "digest")
        return rows.withColumn("original", F.col("keeper.locator")).filter(
            "locator != original"
        )

    def _checks(self) -> DataFrame:
        columns = ("locator", "locator AS original", "true AS same")
        return self._table("checks", like=self._arrivals().selectExpr(*columns))

    def _table(self, name: str, like: DataFrame) -> DataFrame:
        if not files.exists(self.spark, self._path(name)):
            return tables.create_empty_df(self.spark, like.schema)
        return tables.read_table(self.spark, self._path(name), like.schema)

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", self._path("checkpoints", checkpoint_name)
        )
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates using the rules of `DedupStream`; retained rows are unchanged."""
    return DedupStream.over(docs).catch_up().survivors()


def _normalised_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")


def _row_locator(rows: DataFrame) -> Column:
    metadata = rows.metadataColumn("_metadata")
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))


def _aggregate_duplicate_groups(rows: DataFrame, key: Column) -> DataFrame:
    """Return `keeper` and `group_size` per key; both are partially aggregated before the shuffle."""
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "locator",
    )
    return rows.groupBy(key).agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )


def _mark_duplicates(rows: DataFrame) -> DataFrame:
    """Flag each row as retained or duplicate from its `keeper`, which is null for unique rows."""
    is_unique = F.col("keeper").isNull()
    return rows.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper.locator") == F.col("locator"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "locator",
    )


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the source file or directory if `docs` is a plain Parquet scan of it, else None."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    input_files = sorted(docs.inputFiles())
    if (
        not input_files
        or plan.nodeName() != "LogicalRelation"
        or str(plan.relation()) != "parquet"
    ):
        return None
    root_path = str(plan.relation().location().rootPaths().head())
    full_scan = docs.sparkSession.read.schema(docs.schema).parquet(root_path)
    return root_path if sorted(full_scan.inputFiles()) == input_files else None
