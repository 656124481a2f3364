"""Groups of contracts that are transitively linked by shared clients or units.

The groups are the connected components of a graph, found by graph contraction: every node merges
into its smallest neighbour until no edges remain. Node IDs are hashed contract numbers, so even a
long chain of consecutive numbers contracts in parallel and takes a few iterations, not one per edge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.terms import is_lost
from duebook.storage.scratch import Materialiser, materialise

# Salt buckets per client or unit. Contracts are linked within each bucket, then across buckets.
_NUM_SLICES = 1024


def find_linked_groups(activity_log: DataFrame) -> DataFrame:
    """Return each contract with its group's lowest contract number, size and lost contract count."""
    contract_links = materialise(
        activity_log.groupBy("contract_number", "client_number", "system_id").agg(
            F.bool_or(is_lost()).alias("lost")
        )
        # This hash is one-to-one on 64-bit integers, so node IDs cannot collide.
        .withColumn("node", F.xxhash64("contract_number"))
    )
    contracts = contract_links.groupBy("contract_number", "node").agg(
        F.bool_or("lost").alias("lost")
    )
    members = materialise(
        _relabel_nodes(
            contracts, "node", find_connected_components(_build_edges(contract_links))
        )
    )
    # Materialise so that the final join has two plain inputs and Spark can split a skewed group.
    groups = materialise(
        members.groupBy("node").agg(
            F.min("contract_number").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count_if("lost").alias("lost_contracts"),
        )
    )
    return members.join(groups, "node").drop("node", "lost")


def _build_edges(contract_links: DataFrame) -> DataFrame:
    """Build edges between contracts that share a client or unit: one per contract, not per pair."""
    node, link_key = F.col("node"), F.col("shared")
    client_key = F.concat(F.lit("client:"), F.col("client_number").cast("string"))
    unit_key = F.concat(F.lit("unit:"), F.nullif("system_id", F.lit("")))
    salted_window = Window.partitionBy(link_key, F.pmod(node, F.lit(_NUM_SLICES)))
    # Bucket heads (minimum nodes) share one partition; other nodes are partitioned by their head.
    head_window = Window.partitionBy(link_key, F.nullif("head", node))
    return (
        contract_links.select(
            node, F.explode(F.array(client_key, unit_key)).alias("shared")
        )
        .filter(link_key.isNotNull())
        .withColumn("head", F.min(node).over(salted_window))
        .select(F.min("head").over(head_window).alias("low"), node.alias("high"))
        .filter(F.col("low") != F.col("high"))
    )


def find_connected_components(
    edges: DataFrame, materialiser: Materialiser = materialise
) -> DataFrame:
    """Map each node (`child`) to the representative (`parent`) of its connected component.

    `edges` has the columns `low` and `high`, with `low < high`. `materialiser` stores the results
    of each iteration.
    """
    mappings = []
    edges = materialiser(edges)
    while not mappings or not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("low", "high")).alias("child"), "low"
        )
        min_neighbours = materialiser(
            endpoints.groupBy("child").agg(F.min("low").alias("parent"))
        )
        # Pointer jumping to the parent's parent nearly halves the number of iterations.
        mapping = _relabel_nodes(min_neighbours, "parent", min_neighbours)
        mappings.append(mapping)
        edges = materialiser(
            _relabel_nodes(_relabel_nodes(edges, "low", mapping), "high", mapping)
            .filter(F.col("low") != F.col("high"))
            .select(
                F.least("low", "high").alias("low"),
                F.greatest("low", "high").alias("high"),
            )
            .distinct()
        )
    # Later mappings are smaller, so composing them in reverse keeps every join cheap.
    return reduce(
        lambda later, earlier: _relabel_nodes(earlier, "parent", later),
        reversed(mappings),
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent in `mapping`, leaving unmapped nodes as is."""
    parents = mapping.select(
        F.col("child").alias(column), F.col("parent").alias("_parent")
    )
    return (
        df.join(parents, column, "left")
        .withColumn(column, F.coalesce("_parent", column))
        .select(*df.columns)
    )
