"""Exact Jaccard similarity self-join on word shingles, using signature trees over bounded blocks.

1. A prefilter eliminates most texts. The rest are deduplicated to one `node` per distinct set.
2. Each set lists the shingles it shares with other sets, rarest first. Two sets can match only if
   the prefixes of these lists have a shingle in common (prefix filtering).
3. Each set is assigned a leader: the most typical set (highest fraction of shared shingles) with
   which it shares a prefix shingle. Each leader's sets are partitioned into blocks, and each
   block's tree is self-joined.
4. Trees from two blocks are joined only for sets that share a prefix shingle and are not yet known
   to be connected. A large cluster of near-duplicates therefore takes linear time, and only sets
   that narrowly miss the cluster are compared with all of its members.

Aggregates are materialised before being joined back to their rows. This gives the join two plain
inputs, which lets Spark split skewed join keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.selection import (
    document_key,
    with_match_flag,
    semi_join,
    anti_join,
    bloom_prefilter,
)
from duebook.llm.shingles import HASH_BITS, ShingleSimilarity, find_candidate_texts
from duebook.llm.signature_tree import ShingleBlock, SignatureNode
from duebook.llm.workers import map_text_slices
from duebook.operators.linkage import find_connected_components
from duebook.storage.scratch import Materialiser, materialise, working_tables

# Target number of shingles per block. A single larger set may exceed it.
BLOCK_SHINGLES = 1 << 19

# Fixed cost added to each set's shingle count, which limits the number of tiny sets in a block.
_SET_OVERHEAD = 128
_SHINGLE_SET_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_digest binary, shingles array<long>"
_LABEL_SCHEMA = pa.schema({"node": pa.int64(), "label": pa.int64()})
_PAIR_SCHEMA = pa.schema(
    {"low": pa.int64(), "high": pa.int64(), "jaccard": pa.float64()}
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size` and `set_digest` per row.

    Groups are the connected components of the similarity graph. A component's id is its smallest
    `doc_id`, and is null only if all of its ids are null. Rows with identical shingle sets have the
    same digest. Texts that are null or have no words match nothing, not even identical texts, and
    long texts are compared in full. Each row is counted separately, regardless of its id.
    `block_shingles` does not affect the results.
    """
    return _assign_components(docs, similarity, block_shingles).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        "set_digest",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one unchanged row per `near_duplicate_groups` component: the one with the smallest id.

    Ties between different texts with that id are broken by text hash.
    """
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    is_representative = (F.col("first") == _representative_key()).alias("stays")
    grouped_keys = materialise(
        _assign_components(docs, similarity, block_shingles)
        .where(F.col("first").isNotNull())
        .select(F.struct(doc_id, "text_hash").alias("key"), is_representative)
    )
    representatives = semi_join(
        docs, document_key(), grouped_keys.where("stays").select("key")
    )
    singletons = anti_join(docs, document_key(), grouped_keys.select("key"))
    return singletons.union(representatives.dropDuplicates(["doc_id", "text"]))


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for every matching pair of distinct shingle sets.

    Each set is identified by the smallest id among its rows. A cluster of n near-duplicates has
    O(n^2) pairs; `near_duplicate_groups` finds the cluster without enumerating them.
    """
    with working_tables(docs.sparkSession) as persist:
        _, distinct_sets = _build_shingle_sets(docs, similarity, persist)
        blocks = _CandidateBlocks.cut(
            distinct_sets, similarity, block_shingles, persist
        )
        tiles = blocks.own_tiles().unionByName(blocks.crossing_tiles(None, persist))
        doc_ids = distinct_sets.select("node", "doc_id")
        sorted_ids = F.array_sort(F.array("low_id", "high_id"))
        return materialise(
            _join_tiles(tiles, partial(_find_tile_pairs, similarity), _PAIR_SCHEMA)
            .distinct()
            .join(doc_ids.toDF("low", "low_id"), "low")
            .join(doc_ids.toDF("high", "high_id"), "high")
            .select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "jaccard",
            )
        )


def _assign_components(
    docs: DataFrame, similarity: ShingleSimilarity, block_shingles: int
) -> DataFrame:
    """Return every row with its component's representative key (`first`) and `component_size`.

    Both are null for single-row components.
    """
    with working_tables(docs.sparkSession) as persist:
        rows, distinct_sets = _build_shingle_sets(docs, similarity, persist)
        blocks = _CandidateBlocks.cut(
            distinct_sets, similarity, block_shingles, persist
        )
        label_tile = partial(_label_tile_components, similarity)
        local_labels = persist(
            _join_tiles(blocks.own_tiles(), label_tile, _LABEL_SCHEMA)
        )
        labels = local_labels.union(
            _join_tiles(
                blocks.crossing_tiles(local_labels, persist), label_tile, _LABEL_SCHEMA
            )
        )
        edges = labels.selectExpr(
            "least(node, label) AS low", "greatest(node, label) AS high"
        )
        roots = find_connected_components(edges, persist).toDF("node", "root")
        set_roots = distinct_sets.join(roots, "node").select("set_digest", "root")
        component_key = F.struct(
            "root",
            F.when(F.col("root").isNull(), F.col("set_digest")).alias("unlinked_set"),
            F.when(F.col("n_shingles") == 0, F.col("row_id")).alias("empty_row"),
        )
        members = materialise(
            rows.join(set_roots, "set_digest", "left").select(
                "doc_id",
                "text_hash",
                "n_shingles",
                "set_digest",
                component_key.alias("component"),
            )
        )
        component_stats = members.groupBy("component").agg(
            F.min(_representative_key()).alias("first"),
            F.count("*").alias("component_size"),
        )
        return members.join(
            materialise(component_stats.where("component_size > 1")),
            "component",
            "left",
        )


def _representative_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _build_shingle_sets(
    docs: DataFrame, similarity: ShingleSimilarity, persist: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set size and digest, and the distinct sets passing the prefilter."""
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    flagged = with_match_flag(
        texts,
        F.col("text_hash"),
        persist(find_candidate_texts(texts, similarity)),
        "may_link",
    )
    shingled = map_text_slices(
        flagged, partial(_shingle_batch, similarity), _SHINGLE_SET_SCHEMA
    )
    rows = persist(shingled.withColumn("row_id", F.monotonically_increasing_id()))
    distinct_sets = (
        rows.where(F.col("shingles").isNotNull()).groupBy("set_digest")
        # xxhash64 is a bijection on 64-bit integers, so node ids cannot collide.
        .agg(
            F.xxhash64(F.min("row_id")).alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.first("shingles").alias("shingles"),
        )
    )
    return rows, persist(distinct_sets)


def _shingle_batch(
    similarity: ShingleSimilarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = similarity.shingle_sets(batch["text"])
    candidate_sets = [
        shingles if may_link else None
        for shingles, may_link in zip(sets, batch["may_link"].to_pylist())
    ]
    columns = {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "set_digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)


@dataclass(frozen=True)
class _CandidateBlocks:
    """Candidate shingle sets, partitioned into blocks.

    Attributes:
        sets: `node`, its full set `size`, and the `shingles` shared with other sets, rarest first.
        prefixes: `shingle`, `node`, `size`, and the shingle count from that position on (`left`).
        places: `node`, its `block`, its `leader`, and that leader's number of `blocks`.
    """

    similarity: ShingleSimilarity
    block_shingles: int
    sets: DataFrame
    prefixes: DataFrame
    places: DataFrame

    @classmethod
    def cut(
        cls,
        distinct_sets: DataFrame,
        similarity: ShingleSimilarity,
        block_shingles: int,
        persist: Materialiser,
    ) -> _CandidateBlocks:
        sets = _build_shared_shingle_lists(distinct_sets, similarity, persist)
        prefixes = _build_prefix_index(sets, similarity, persist)
        best_leader = F.min("leader").node.alias("leader")
        followers = persist(prefixes.groupBy("node", "listed").agg(best_leader))
        assignments = persist(
            _assign_blocks(followers, block_shingles, persist, is_recut=False)
        )
        return cls(similarity, block_shingles, sets, prefixes, assignments)

    def own_tiles(self) -> DataFrame:
        """Return one self-join tile per block, including its leader to connect a group's blocks."""
        block_members = self.places.select(
            "block", F.explode(F.array("node", "leader")).alias("node")
        )
        tile_members = block_members.distinct().withColumns(
            {"other": F.col("block"), "label": F.col("node")}
        )
        return tile_members.join(self.sets, "node")

    def crossing_tiles(
        self, labels: DataFrame | None, persist: Materialiser
    ) -> DataFrame:
        """Replicate each set once per `other` block in which it may have a match still needed.

        Sets with the same `label` are already known to be connected. For each shingle, sets with
        its most frequent label need not be compared with each other, which skips nearly all sets
        in a large cluster.
        """
        assignments = self.places.withColumn("label", F.col("node"))
        if labels is not None:
            assignments = self._recut(labels, persist)
        assignments = assignments.select("node", "block", "label", "is_recut")
        block_prefixes = persist(
            self.prefixes.select("shingle", "node", "size", "left").join(
                assignments, "node"
            )
        )
        # Sets already compared within their initial block share this key.
        comparison_key = F.when(F.col("is_recut"), F.col("node")).otherwise(
            F.col("block")
        )
        unresolved_shingles = (
            block_prefixes.groupBy("shingle", "label")
            .agg(
                F.count("*").alias("sets"),
                F.min(comparison_key).alias("a"),
                F.max(comparison_key).alias("z"),
            )
            .groupBy("shingle")
            .agg(
                F.max(F.struct("sets", "label")).label.alias("commonest"),
                ((F.count("*") > 1) & (F.min("a") != F.max("z"))).alias("is_contested"),
            )
            .where("is_contested")
        )
        is_common = (F.col("label") == F.col("commonest")).alias("is_common")
        unresolved_prefixes = persist(
            block_prefixes.join(persist(unresolved_shingles), "shingle").select(
                *block_prefixes.columns, is_common
            )
        )
        # Best-case size and overlap bounds per shingle and block: the top level of the traversal.
        block_bounds = unresolved_prefixes.groupBy(
            "shingle", F.col("is_common").alias("side"), F.col("block").alias("other")
        ).agg(F.min("size").alias("smallest"), F.max("left").alias("most_left"))
        probe_sides = F.when(F.col("is_common"), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        max_overlap = F.least("left", "most_left")
        tile_members = persist(
            unresolved_prefixes.withColumn("side", F.explode(probe_sides))
            .join(block_bounds, ["shingle", "side"])
            .where((F.col("block") != F.col("other")) | F.col("is_recut"))
            .where(self.similarity.links(max_overlap, F.col("size"), F.col("smallest")))
            .select("node", "block", "other", "label")
            .distinct()
        )
        candidate_sets = bloom_prefilter(
            self.sets, F.col("node"), tile_members.select("node")
        )
        return tile_members.join(candidate_sets, "node")

    def _recut(self, labels: DataFrame, persist: Materialiser) -> DataFrame:
        """Label the block assignments and move a large group's unconnected sets to new blocks.

        Otherwise, a few such sets in every block would force all of the group's blocks to be joined
        with each other.
        """
        label = F.coalesce("label", "node")
        assignments = self.places.join(labels, "node", "left").withColumn(
            "label", label
        )
        needs_reassignment = (F.col("label") != F.col("leader")) & (F.col("blocks") > 1)
        unconnected = assignments.where(needs_reassignment).drop("blocks")
        reassigned = _assign_blocks(
            unconnected, self.block_shingles, persist, is_recut=True
        )
        return assignments.where(~needs_reassignment).unionByName(reassigned)


def _assign_blocks(
    sets: DataFrame, block_shingles: int, persist: Materialiser, *, is_recut: bool
) -> DataFrame:
    """Hash-partition each leader's `sets` into as many blocks as their shingle count requires."""
    num_blocks = F.ceil(F.sum(F.col("listed") + _SET_OVERHEAD) / block_shingles).alias(
        "blocks"
    )
    block_id = F.xxhash64("leader", F.pmod("node", "blocks"), F.lit(is_recut))
    with_block_counts = sets.join(
        persist(sets.groupBy("leader").agg(num_blocks)), "leader"
    )
    return with_block_counts.withColumns(
        {"block": block_id, "is_recut": F.lit(is_recut)}
    )


def _build_shared_shingle_lists(
    distinct_sets: DataFrame, similarity: ShingleSimilarity, persist: Materialiser
) -> DataFrame:
    """Return the sets with enough shared shingles to match, each with its list of those shingles."""
    exploded = distinct_sets.select(
        "node", _listed().alias("size"), F.explode("shingles").alias("shingle")
    )
    shingle_counts = persist(exploded.groupBy("shingle").count().where("count > 1"))
    # Pack the log-scaled frequency into the top byte, so shingles sort by rarity as single integers.
    frequency_bits = F.shiftleft(F.floor(3 * F.log2("count")), HASH_BITS)
    rarest_first = F.sort_array(F.collect_list(frequency_bits + F.col("shingle")))
    sets = (
        exploded.join(shingle_counts, "shingle")
        .groupBy("node", "size")
        .agg(rarest_first.alias("shingles"))
    )
    return persist(sets.where(similarity.could_link(_listed(), F.col("size"))))


def _build_prefix_index(
    sets: DataFrame, similarity: ShingleSimilarity, persist: Materialiser
) -> DataFrame:
    """Index the shingles that could be a matching pair's first in common, each with its `leader`."""
    remaining = F.col("left")
    size = F.col("size")
    num_shared = F.col("listed")
    entries = (
        sets.withColumn("listed", _listed())
        .select(
            "node",
            size,
            num_shared,
            F.posexplode("shingles").alias("position", "shingle"),
        )
        .withColumn("left", num_shared - F.col("position"))
        .where(similarity.could_link(remaining, size))
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.min(F.struct((size / num_shared).alias("oddness"), "node")).alias("leader"),
        F.min(size).alias("smallest"),
        F.count("*").alias("count"),
    )
    return persist(
        entries.join(persist(shingle_stats.where("count > 1")), "shingle")
        .where(similarity.links(remaining, size, F.col("smallest")))
        .select("shingle", "node", size, remaining, num_shared, "leader")
    )


def _listed() -> Column:
    return F.size("shingles").cast("long")


def _join_tiles(
    tiles: DataFrame, join_fn: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply `join_fn` to each single-block tile and each two-block tile with sets on both sides."""

    def join_tile(tile: pa.Table) -> pa.Table:
        has_both_sides = tile["other"][0] in tile["block"].unique()
        return join_fn(tile) if has_both_sides else schema.empty_table()

    tile_keys = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return (
        tiles.withColumns(tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(join_tile, from_arrow_schema(schema))
    )


def _build_signature_trees(
    similarity: ShingleSimilarity, tile: pa.Table
) -> tuple[ShingleBlock, SignatureNode, SignatureNode]:
    block = ShingleBlock(
        tile["shingles"].combine_chunks(), tile["size"].to_numpy(), similarity
    )
    block_ids = tile["block"].to_numpy()
    trees = [
        block.tree(np.flatnonzero(block_ids == block_id))
        for block_id in np.unique(block_ids)
    ]
    return block, trees[0], trees[-1]


def _label_tile_components(similarity: ShingleSimilarity, tile: pa.Table) -> pa.Table:
    """Return each `node` connected to a more typical one, with the most typical as its `label`."""
    num_shared = tile["shingles"].combine_chunks().value_lengths().to_numpy()
    tile = tile.take(
        np.lexsort([tile["node"].to_numpy(), tile["size"].to_numpy() / num_shared])
    )
    _, first_indices, inverse = np.unique(
        tile["label"].to_numpy(), return_index=True, return_inverse=True
    )
    block, left, right = _build_signature_trees(similarity, tile)
    nodes = tile["node"].to_numpy()
    initial_roots = first_indices[inverse]
    final_roots = block.components(left, right, initial_roots)
    relabelled = first_indices[final_roots[first_indices] != first_indices]
    return pa.table(
        {"node": nodes[relabelled], "label": nodes[final_roots[relabelled]]}
    )


def _find_tile_pairs(similarity: ShingleSimilarity, tile: pa.Table) -> pa.Table:
    block, left, right = _build_signature_trees(similarity, tile)
    left_idx, right_idx, overlaps = np.fromiter(
        block.pairs(left, right), (np.int64, 3)
    ).T
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    low, high = np.sort([nodes[left_idx], nodes[right_idx]], axis=0)
    jaccard = overlaps / (sizes[left_idx] + sizes[right_idx] - overlaps)
    return pa.table({"low": low, "high": high, "jaccard": jaccard})
