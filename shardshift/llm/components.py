"""Connected components of an edge list whose nodes are numbers, strings or bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from shardshift.llm.frames import with_group_totals
from shardshift.operators.graph_blocks import label
from shardshift.workspace import materialize, materialize_with_count

# Number of edges a task contracts at a time.
EDGES_PER_BLOCK = 250_000


def connected_components(
    edge_list: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, labelling each component by its smallest node.

    ``edge_list`` has two columns of the same type. Duplicates, self-loops and edges with a null endpoint are ignored.

    In each iteration, tasks contract their own block of edges into stars and leaf nodes are pruned, so converged
    components and the leaves of high-degree nodes need no further iterations. The remaining graph goes through a
    salted large-star and small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    This repeats until the graph fits in one block, after which pruned nodes inherit their neighbours' labels.
    """
    endpoints = edge_list.toDF("one", "other").filter("one != other")
    edges = endpoints.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    contract_partition = partial(contract_links, block_links=block_links)
    pruned_edges = []
    while True:
        edges, num_edges = materialize_with_count(edges.distinct(), "links")
        num_blocks = max(1, ceil(num_edges / block_links))
        edges = materialize(
            edges.coalesce(num_blocks).mapInArrow(contract_partition, edges.schema),
            "stars",
        )
        if num_blocks == 1:
            break
        node_occurrences = edges.select("high").union(edges.select("low").distinct())
        internal_nodes = materialize(
            node_occurrences.groupBy("high").count().filter("count > 1"), "inner-nodes"
        )
        pruned_edges.append(edges.join(internal_nodes, "high", "anti"))
        internal_edges = materialize(
            edges.join(internal_nodes, "high", "semi"), "links"
        )
        edges = _small_star(materialize(_large_star(internal_edges), "links"))

    for leaf_edges in reversed(pruned_edges):
        labelled = leaf_edges.join(edges.toDF("low", "root"), "low", "left").selectExpr(
            "high", "coalesce(root, low)"
        )
        edges = materialize(edges.union(labelled), "stars")
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def contract_links(
    batches: Iterable[pa.RecordBatch], block_links: int = EDGES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Contract each block of ``(high, low)`` edges into star graphs with the same connectivity."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges > block_links:
            yield _build_local_stars(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_local_stars(pa.Table.from_batches(buffer))


def _build_local_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
    ).sort()
    (labels,) = label(
        pa.table(
            [pc.index_in(endpoints, nodes) for endpoints in edges.columns],
            ["node", "parent"],
        )
    )
    leaves = labels.filter(pc.not_equal(labels["node"], labels["component"]))
    return pa.record_batch(
        {"high": nodes.take(leaves["node"]), "low": nodes.take(leaves["component"])}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and all its neighbours."""
    reversed_edges = edges.selectExpr("low AS node", "high AS neighbour")
    adjacency = reversed_edges.union(edges.select("high", "low"))
    adjacency = with_group_totals(
        adjacency, ["node"], "neighbour", low=(F.min, least("node", "neighbour"))
    )
    return adjacency.filter("neighbour > node").selectExpr("neighbour AS high", "low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = with_group_totals(edges, ["high"], "low", lowest=(F.min, col("low")))
    return edges.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
