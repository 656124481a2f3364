"""Classify URLs against allow and block rules using a sort-merge range join.

Reversing `www.example.com` gives `com.example.www.`, so a host and its subdomains form one key
interval, and any two intervals are either nested or disjoint. Rules and URLs are sorted together,
then scanned once with a stack of the hosts enclosing the current key. Neither side is broadcast.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.selection import bounded_sample
from duebook.llm.workers import configure_workers

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    ranges: int | None = None,
) -> DataFrame:
    """Return each row's `page_id`, URL `host` and `path`, matching `rule` and `verdict`.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a
    prefix of the URL path. The longest rule takes precedence, with ties broken by the longer host
    and then by `block`. If no rule matches, the rule is null and the verdict is `default`. Hosts
    are ASCII-lowercased and retain any port; paths are compared verbatim.

    A URL that is null or has no `://` gets an empty host and path. Every row is classified
    regardless of its ID. A rule with a null path matches all paths, and a rule without a host or
    verdict is ignored. Keys are range-partitioned into `ranges` partitions, defaulting to the
    shuffle partition count. Salting spreads skewed hosts and duplicate rows across partitions.
    """
    spark = pages.sparkSession
    configure_workers(spark)
    url = F.coalesce("url", F.lit(""))
    # The partition ID spreads duplicate rows and, unlike a row number, is stable on task retry.
    salt = F.shiftrightunsigned(F.xxhash64("page_id", url, F.spark_partition_id()), 1)
    urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        salt.alias("salt"),
    ).withColumn("key", _reversed_host_key())
    rule_intervals = (
        rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .withColumns(
            {"path": F.coalesce("path", F.lit("")), "key": _reversed_host_key()}
        )
    )

    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioner = _build_range_partitioner(urls, ranges)
    # "/" follows "." in ASCII, so this is the interval's exclusive upper bound.
    upper_bound = F.concat(F.left("key", F.length("key") - 1), F.lit("/"))
    overlapping_ranges = F.sequence(
        partitioner("key", F.lit(-1)), partitioner(upper_bound, F.lit(-1))
    )
    merged = (
        urls.withColumn("range", partitioner("key", "salt"))
        .unionByName(
            rule_intervals.withColumn("range", F.explode(overlapping_ranges)),
            allowMissingColumns=True,
        )
        .repartitionById(ranges, "range")
        .sortWithinPartitions("key", F.col("verdict").isNull())
        .select("page_id", "host", "path", "key", "verdict")
    )
    classified = merged.mapInArrow(
        _apply_sorted_rules, merged.withColumnRenamed("key", "rule").schema.toNullable()
    )
    return classified.fillna({"verdict": default})


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _build_range_partitioner(urls: DataFrame, ranges: int) -> Callable[..., Column]:
    """Build a UDF mapping (key, salt) to a partition. Sampled boundaries never affect verdicts."""
    indexed_urls = urls.select(
        "key", "salt", F.monotonically_increasing_id().alias("number")
    )
    sample_df = bounded_sample(
        indexed_urls, F.col("number"), ranges * _SAMPLES_PER_RANGE
    )
    sample = sorted((row.key, row.salt) for row in sample_df.collect())
    boundaries = [sample[len(sample) * i // ranges] for i in range(1, ranges) if sample]

    def get_partition_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist())
        return pa.array(
            [bisect_right(boundaries, salted_key) for salted_key in salted_keys],
            pa.int32(),
        )

    return F.arrow_udf(get_partition_ids, "int")


@dataclass
class _HostRules:
    """Rules for one host, active while the scan is within its key interval."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if (prefix := path[:length]) in self.verdicts:
                yield self.host + prefix, self.verdicts[prefix]


def _apply_sorted_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URL rows (null verdict) against the rule rows that precede them in sort order."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))
