"""Word shingling, and a prefilter that prunes texts with too many unique shingles to match."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.words import (
    EncodedWords,
    chain_hashes,
    lengths_to_offsets,
    find_run_starts,
)
from duebook.llm.workers import map_batches, map_text_slices

Count = TypeVar("Count", int, np.ndarray, Column)

# Hashes leave the top byte of a 64-bit integer free for a shingle sort key.
HASH_BITS = 56
# Each prefilter task holds the shingles of about this many bytes of text.
_SHARD_BYTES = 32 << 20
# Sentinel that replaces the text hash of a shingle already known to occur in multiple texts.
_MULTIPLE_HOLDERS = 0
_POSTINGS_SCHEMA = "shard int, shingles array<long>, holders array<long>, askers array<long>, needs array<long>"
_OVERLAP_SCHEMA = "text_hash long, needs long"


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts match if their `width`-word shingles have Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    has a single shingle of all its words. Shingles are compared by `HASH_BITS`-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes; empty if it is null or has no words."""
        words = EncodedWords.split(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = reduce(
            chain_hashes, (np.roll(word_hashes, -shift) for shift in range(self.width))
        )
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if 0 < end - start < self.width:
                text_shingles = reduce(chain_hashes, word_hashes[start:end, None])
            else:
                text_shingles = shingles[start : max(start, end - self.width + 1)]
            text_shingles = np.sort(text_shingles >> 64 - HASH_BITS)
            shingle_sets.append(
                text_shingles[find_run_starts(text_shingles)].view(np.int64)
            )
        return shingle_sets

    def links(self, overlap: Count, size: Count, other_size: Count) -> Count:
        """Return whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def could_link(self, overlap: Count, size: Count) -> Count:
        """Return whether the upper bound on similarity, `overlap` / `size`, meets the threshold."""
        return 100 * overlap >= self.percent * size


def find_candidate_texts(
    texts_df: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the `text_hash` of every `text` that may match a different one, plus false positives.

    At 80 percent, a text cannot match if over a fifth of its shingles are unique to it. Probing
    about a third of the hash range proves that for most texts. Shingles are shuffled as arrays, to
    one task per shard of that range, and are deduplicated within each slice of texts beforehand.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = max(shuffle_partitions, total_bytes // _SHARD_BYTES)
    build_postings = partial(_build_postings, similarity, shards)
    postings_df = map_text_slices(
        texts_df.select("text_hash", "text"), build_postings, _POSTINGS_SCHEMA
    )
    return (
        map_batches(
            postings_df.repartitionById(shards, "shard"),
            _find_shared_shingles,
            _OVERLAP_SCHEMA,
        )
        .groupBy("text_hash")
        .agg(
            F.count_if(F.col("needs").isNull()).alias("shared"),
            F.min("needs").alias("needs"),
        )
        .filter("shared >= needs")
        .select("text_hash")
    )


def _build_postings(
    similarity: ShingleSimilarity, shards: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build per-shard postings (`shingles`, `holders`) and minimum overlaps (`askers`, `needs`)."""
    text_hashes, row_indices = np.unique(
        batch["text_hash"].to_numpy(), return_index=True
    )
    shingle_sets = similarity.shingle_sets(batch["text"].take(row_indices))
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles, text_indices = np.concatenate(shingle_sets), np.repeat(
        np.arange(len(shingle_sets)), set_sizes
    )
    is_probed = shingles % 400 < 7 * (100 - similarity.percent) + 1
    shingles, text_indices = shingles[is_probed], text_indices[is_probed]
    distinct_shingles, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared_shingles = distinct_shingles[counts > 1]
    is_singleton = counts[inverse] == 1
    max_unique = set_sizes * (100 - similarity.percent) // 100
    min_overlaps = (
        np.bincount(text_indices[is_singleton], minlength=len(shingle_sets))
        - max_unique
    )

    owner_hashes = np.append(
        text_hashes[text_indices[is_singleton]],
        np.full(len(shared_shingles), _MULTIPLE_HOLDERS),
    )
    shingles = np.append(shingles[is_singleton], shared_shingles)
    shingle_shards = (shingles >> 16) % shards
    text_shards = text_hashes % shards
    used_shards = np.union1d(shingle_shards, text_shards)
    columns = [
        pa.array(used_shards, pa.int32()),
        *_split_by_shard(used_shards, shingle_shards, shingles, owner_hashes),
        *_split_by_shard(used_shards, text_shards, text_hashes, min_overlaps),
    ]
    return pa.record_batch(columns, ["shard", "shingles", "holders", "askers", "needs"])


def _split_by_shard(
    used_shards: np.ndarray, shards: np.ndarray, *columns: np.ndarray
) -> list[pa.ListArray]:
    """Partition each column into one list per shard in `used_shards`."""
    order = np.argsort(shards, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(np.searchsorted(used_shards, shards), minlength=len(used_shards))
    )
    return [pa.ListArray.from_arrays(offsets, values[order]) for values in columns]


def _find_shared_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row with null `needs` per shared shingle of a text, and pass minimum overlaps through.

    Only one text hash is kept in memory per shingle, however many texts contain it.
    """
    shingles = owner_hashes = np.empty(0, np.int64)
    for batch in batches:
        shingles = np.append(shingles, batch["shingles"].flatten())
        owner_hashes = np.append(owner_hashes, batch["holders"].flatten())
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        owner_hashes = owner_hashes[order]
        run_starts = find_run_starts(shingles)
        min_owners = np.minimum.reduceat(owner_hashes, run_starts)
        sole_owners = np.where(
            min_owners == np.maximum.reduceat(owner_hashes, run_starts),
            min_owners,
            _MULTIPLE_HOLDERS,
        )
        overlapping_texts = owner_hashes[
            np.repeat(
                sole_owners == _MULTIPLE_HOLDERS,
                np.diff(run_starts, append=len(owner_hashes)),
            )
        ]
        overlapping_texts = overlapping_texts[overlapping_texts != _MULTIPLE_HOLDERS]
        shingles = shingles[run_starts]
        owner_hashes = sole_owners
        column_names = ["text_hash", "needs"]
        yield pa.record_batch(
            [overlapping_texts, pa.nulls(len(overlapping_texts), pa.int64())],
            column_names,
        )
        yield pa.record_batch(
            [batch["askers"].flatten(), batch["needs"].flatten()], column_names
        )
