"""Reachability, topological ordering and connected components for directed graphs of any size.

Joining the edges once per hop of the longest path would shuffle the whole graph twenty times.
However, dependencies are local: they rarely cross schemas and almost never cross databases. The graph
is therefore partitioned on those boundaries into size-checked blocks. Tasks fully traverse their blocks,
and Spark joins only the cross-block edges (Tian et al., "From 'Think Like a Vertex' to
'Think Like a Graph'", 2013). Partitioning affects the number of passes, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, xxhash64

from shardshift.operators import graph_blocks
from shardshift.operators.numbering import add_row_numbers
from shardshift.session import union_all
from shardshift.workspace import materialize, materialize_with_metrics

# Number of nodes and edges that a task holds in memory at a time.
BLOCK_ROWS = 500_000


@dataclass(frozen=True)
class Graph:
    """A directed graph partitioned into blocks; see ``build``.

    :param nodes: ``(scope, node, block)``.
    :param edges: distinct ``(scope, parent, node, parent_block, block)``.
    :param scope_rows: an upper bound on the number of nodes per scope.
    """

    nodes: DataFrame
    edges: DataFrame
    has_crossings: bool
    is_scoped: bool
    block_rows: int
    scope_rows: int

    @classmethod
    def build(
        cls,
        nodes: DataFrame,
        edges: DataFrame,
        near: Sequence[str],
        scope: str | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> Graph:
        """Partition a graph into blocks and materialize it.

        :param nodes: one row per ``node`` (bigint), with the ``near`` columns.
        :param edges: ``(parent, node)`` pairs. Self-loops, duplicates and edges with an endpoint missing
            from ``nodes`` are ignored.
        :param near: locality columns that adjacent nodes tend to share, coarsest first. The first defines the blocks;
            those exceeding ``block_rows`` are split by the next, then by connected component, and finally by node.
        :param scope: a bigint column in both inputs that identifies independent graphs, such as one per run.
        """
        scope_id = f"bigint({scope or 0}) AS scope"
        split_keys = ", ".join(f"xxhash64({column})" for column in [*near[1:], "node"])
        block_nodes = nodes.selectExpr(
            scope_id,
            "node",
            f"xxhash64({near[0]}) AS block",
            f"array({split_keys}) AS homes",
        )
        edges = (
            edges.filter("parent != node")
            .selectExpr(scope_id, "parent", "node")
            .distinct()
        )

        for depth in range(len(near) + 1):
            block_nodes, edges, total_rows, has_crossings = _materialize_graph(
                block_nodes, edges
            )
            local_rows = union_all([block_nodes, edges.filter("block = parent_block")])
            block_sizes = local_rows.groupBy("block").agg(count("*").alias("size"))
            if (
                total_rows <= block_rows
                or depth == len(near)
                or block_sizes.filter(f"size > {block_rows}").isEmpty()
            ):
                break
            block_nodes = _split_large_blocks(
                block_nodes, block_sizes, depth, block_rows
            )
        graph = cls(
            block_nodes.drop("homes"),
            edges,
            has_crossings,
            scope is not None,
            block_rows,
            total_rows,
        )
        return (
            graph._cut_by_component() if has_crossings and depth == len(near) else graph
        )

    def reversed(self) -> Graph:
        """Return the graph with every edge reversed."""
        swapped = (
            "scope",
            "node AS parent",
            "parent AS node",
            "block AS parent_block",
            "parent_block AS block",
        )
        return replace(self, edges=self.edges.selectExpr(*swapped))

    def per_origin(self, reachable: DataFrame) -> Graph:
        """Return the subgraph reachable from each origin in a ``reach`` result, scoped by origin.

        Each origin gets its own copy of the blocks, which are never larger than the originals.
        """
        block_expr = "xxhash64(origin, block) AS block"
        nodes = reachable.join(self.nodes, "node").selectExpr(
            "origin AS scope", "node", block_expr
        )
        edges = reachable.selectExpr("origin", "node AS parent").join(
            self.edges, "parent"
        )
        edges = edges.selectExpr(
            "origin AS scope",
            "parent",
            "node",
            "xxhash64(origin, parent_block) AS parent_block",
            block_expr,
        )
        return replace(self, nodes=nodes, edges=edges, is_scoped=True)

    def reach(self, seeds: DataFrame) -> DataFrame:
        """Return ``(origin, node, hops)`` for the shortest path from each origin to every reachable node.

        ``seeds`` contains the ``(origin, node)`` pairs at distance 1. The search also terminates on cyclic graphs.
        """
        frontier = visited = self._entries(seeds)
        results = []
        while True:
            results.append(materialize(self._walk(frontier), "reached"))
            if not self.has_crossings:
                return results[0]
            candidates = (
                results[-1]
                .selectExpr("origin", "node AS parent", "hops + 1 AS hops")
                .join(self.edges.filter("block != parent_block"), "parent")
                .groupBy("origin", "node", "block")
                .agg(F.min("hops").alias("hops"))
            )
            not_shorter = expr(
                "old.origin = new.origin AND old.node = new.node AND old.hops <= new.hops"
            )
            frontier = materialize(
                candidates.alias("new").join(visited.alias("old"), not_shorter, "anti"),
                "entries",
            )
            if frontier.isEmpty():
                shortest_paths = (
                    union_all(results)
                    .groupBy("origin", "node")
                    .agg(F.min("hops").alias("hops"))
                )
                return materialize(shortest_paths, "reached")
            visited = visited.unionByName(frontier)

    def reach_in_passing(self, seeds: DataFrame) -> DataFrame:
        """Compute ``reach`` for use in an aggregation, materializing only the searches that cross blocks."""
        entry_points = self._entries(seeds)
        if not self.has_crossings:
            return self._walk(entry_points)
        boundary = (
            self.edges.filter("block != parent_block")
            .selectExpr("0L AS origin", "parent AS node")
            .distinct()
        )
        ancestors = self.reversed()._walk(self._entries(boundary))
        cross_block = materialize(
            entry_points.join(ancestors, "node", "semi").select("origin").distinct(),
            "leaving",
        )
        local = self._walk(
            materialize(entry_points.join(cross_block, "origin", "anti"), "entries")
        )
        return local.unionByName(
            self.reach(
                entry_points.join(cross_block, "origin", "semi").select(
                    "origin", "node"
                )
            )
        )

    def levels(self) -> DataFrame:
        """Return ``(scope, node, level)``, where the level is the length of the longest path from a root.

        The level is null for nodes in or downstream of a cycle.
        """
        return self._ranked(graph_blocks.LEVEL).drop("rank")

    def ranks(self) -> DataFrame:
        """Return ``levels`` plus a ``rank`` that orders each scope like Kahn's algorithm with a FIFO queue.

        Roots come first, and every other node is enqueued when its last parent is dequeued, with ties
        broken by lowest id. The last parent is the one with the highest rank, so sorting by level and
        then by the path of last parents gives the same order without a queue.

        Paths with the same root belong to the same component. If every component fits in a block, a path of
        any length is therefore encoded as three numbers: its level, its root and its position in the block.
        Otherwise paths are stored in full and compacted to their row numbers every ``TRAIL_LEVELS`` levels.
        In both cases the rank array has a bounded length.
        """
        return self._ranked(
            graph_blocks.TRAIL if self.has_crossings else graph_blocks.PLACE
        )

    def components(self) -> DataFrame:
        """Return ``(node, component)``, labeling each weakly connected component with its minimum node id."""
        self._require_one_graph()
        rows = union_all(
            [self.nodes, self.edges.filter("block = parent_block")]
        ).select("block", "node", "parent")
        local_labels = materialize(
            _map_blocks(rows, graph_blocks.label, "node long, component long"), "labels"
        )
        if not self.has_crossings:
            return local_labels
        component_edges = (
            self.edges.filter("block != parent_block")
            .join(local_labels, "node")
            .join(local_labels.toDF("parent", "other"), "parent")
            .selectExpr(
                "greatest(component, other) AS high", "least(component, other) AS low"
            )
        )
        merged = local_labels.join(
            _build_star_forest(component_edges).toDF("component", "low"),
            "component",
            "left",
        )
        return materialize(
            merged.selectExpr("node", "coalesce(low, component) AS component"), "labels"
        )

    def _cut_by_component(self) -> Graph:
        """Assign each component its own block if it fits, since partitioning by node cuts nearly every edge."""
        scoped_ids = {name: xxhash64("scope", name) for name in ("node", "parent")}
        nodes = self.nodes.withColumn("node", scoped_ids["node"])
        edges = self.edges.withColumns(scoped_ids)
        labels = replace(self, nodes=nodes, edges=edges, is_scoped=False).components()
        component_sizes = (
            union_all([nodes, edges]).join(labels, "node").groupBy("component").count()
        )
        oversized = materialize(
            component_sizes.filter(f"count > {self.block_rows}"), "oversized"
        )
        lookup = labels.join(oversized, "component", "anti").selectExpr(
            "node AS id", "component"
        )
        block_nodes = self.nodes.withColumn("id", scoped_ids["node"]).join(
            lookup.dropDuplicates(["id"]), "id", "left"
        )
        block_nodes = block_nodes.selectExpr(
            "scope", "node", "coalesce(component, block) AS block"
        )
        nodes, edges, _, has_crossings = _materialize_graph(block_nodes, self.edges)
        return replace(self, nodes=nodes, edges=edges, has_crossings=has_crossings)

    def _entries(self, seeds: DataFrame) -> DataFrame:
        self._require_one_graph()
        entry_points = seeds.join(self.nodes, "node").selectExpr(
            "origin", "node", "block", "1 AS hops"
        )
        return materialize(entry_points, "entries")

    def _walk(self, entry_points: DataFrame) -> DataFrame:
        """Traverse intra-block edges from ``entry_points``. Blocks with many of them are salted and replicated."""
        salt_counts = entry_points.groupBy("block").agg(
            expr(f"ceil(count(*) / {self.block_rows}) AS lanes")
        )
        local_edges = self.edges.filter("block = parent_block")
        if self.has_crossings:
            local_edges = local_edges.join(salt_counts, "block", "semi")
        salt = "explode(IF(parent IS NULL, array(pmod(xxhash64(origin), lanes)), sequence(0, lanes - 1))) AS lane"
        rows = (
            union_all([entry_points, local_edges])
            # Safe to broadcast: bounded by the number of entry points divided by block_rows.
            .join(broadcast(salt_counts.filter("lanes > 1")), "block", "left")
            .fillna({"lanes": 1})
            .selectExpr("*", salt)
            .selectExpr(
                "xxhash64(block, lane) AS block", "origin", "node", "parent", "hops"
            )
        )
        return _map_blocks(rows, graph_blocks.walk, "origin long, node long, hops int")

    def _ranked(self, form: str) -> DataFrame:
        rank_func = partial(graph_blocks.rank, form=form)
        schema = "scope long, node long, block long, rank array<long>, settled boolean"
        nodes = self.nodes.selectExpr("*", "CAST(NULL AS array<long>) AS rank")
        edges, results, level_offset = self.edges, [], 0
        while True:
            inputs = [nodes, edges.filter("block = parent_block").drop("parent_block")]
            if self.has_crossings:
                # A self-loop keeps a node unresolved while it depends on another block.
                loops = edges.filter("block != parent_block").selectExpr(
                    "scope", "node", "block", "node AS parent"
                )
                inputs.append(loops.distinct())
            ranked = materialize(
                _map_blocks(union_all(inputs), rank_func, schema), "ranks"
            )
            if not self.has_crossings:
                break
            parents = ranked.filter("settled").selectExpr(
                "scope", "node AS parent", "rank"
            )
            edges = materialize(
                edges.join(parents, ["scope", "parent"], "left"), "edges"
            )
            messages = edges.filter("block != parent_block AND rank IS NOT NULL")
            pending = ranked.filter("NOT settled")
            resolved = _with_levels(ranked.filter("settled"), level_offset)
            if not messages.isEmpty():
                candidates = union_all([pending, messages]).groupBy(
                    "scope", "node", "block"
                )
                nodes = candidates.agg(F.max("rank").alias("rank"))
            elif (
                form == graph_blocks.TRAIL
                and not pending.filter(
                    f"rank[0] = {graph_blocks.TRAIL_LEVELS}"
                ).isEmpty()
            ):
                numbered = add_row_numbers(
                    pending, ["scope"], ["rank", "node"], at_most=self.scope_rows
                )
                nodes = numbered.selectExpr(
                    "scope", "node", "block", "array(0L, position) AS rank"
                )
                level_offset += graph_blocks.TRAIL_LEVELS
            else:
                break
            results.append(resolved)
            edges = edges.filter("rank IS NULL").drop("rank")
        return union_all([*results, _with_levels(ranked, level_offset)])

    def _require_one_graph(self) -> None:
        if self.is_scoped:
            raise ValueError("This operation needs a graph without scopes")


def get_topological_order(ranks: DataFrame, scope_rows: int | None = None) -> DataFrame:
    """Convert ``Graph.ranks`` to ``(scope, node, level, position, total)``, excluding scopes with cycles."""
    cyclic = materialize(
        ranks.filter("level IS NULL").select("scope").distinct(), "cyclic"
    )
    return (
        add_row_numbers(ranks, ["scope"], ["rank"], at_most=scope_rows)
        .join(cyclic, "scope", "anti")
        .drop("rank")
    )


def _with_levels(ranked: DataFrame, level_offset: int) -> DataFrame:
    """Return ``(scope, node, level, rank)`` for one pass, adding ``level_offset`` to its relative levels."""
    level = f"rank[0] + {level_offset}"
    rank = f"array_prepend(slice(rank, 2, size(rank)), {level})"
    return ranked.selectExpr(
        "scope",
        "node",
        f"IF(settled, int({level}), NULL) AS level",
        f"IF(settled, {rank}, NULL) AS rank",
    )


def _materialize_graph(
    block_nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame, int, bool]:
    """Materialize the graph. Return its nodes, edges, their combined count and whether any edge crosses blocks."""
    aggs = "count(*) AS total", "count_if(block != parent_block) AS crossings"
    df, metrics = materialize_with_metrics(
        union_all([block_nodes, _assign_edge_blocks(block_nodes, edges)]),
        "graph",
        *aggs,
    )
    nodes = df.filter("parent IS NULL").select(*block_nodes.columns)
    edges = df.filter("parent IS NOT NULL").drop("homes")
    return nodes, edges, metrics["total"], metrics["crossings"] > 0


def _assign_edge_blocks(block_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges between ``block_nodes``, with the block ids of both endpoints."""
    parents = block_nodes.selectExpr("scope", "node AS parent", "block AS parent_block")
    pairs = edges.select("scope", "parent", "node")
    return pairs.join(block_nodes.drop("homes"), ["scope", "node"]).join(
        parents, ["scope", "parent"]
    )


def _split_large_blocks(
    block_nodes: DataFrame, block_sizes: DataFrame, depth: int, block_rows: int
) -> DataFrame:
    # Safe to broadcast: bounded by the graph size divided by block_rows, comparable to a job's partition count.
    oversized = broadcast(block_sizes.filter(f"size > {block_rows}"))
    sub_block = f"pmod(homes[{depth}], ceil(2 * size / {block_rows}))"
    block_expr = f"IF(size IS NULL, block, xxhash64(block, {sub_block})) AS block"
    return block_nodes.join(oversized, "block", "left").selectExpr(
        "scope", "node", block_expr, "homes"
    )


def _map_blocks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    whole_blocks = graph_blocks.whole_blocks

    def process_partition(batches):
        for blocks in whole_blocks(batches):
            yield from func(blocks)

    return (
        df.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(process_partition, schema)
    )


def _build_star_forest(links: DataFrame) -> DataFrame:
    """Rewrite ``(high, low)`` links until every id points directly to the minimum id in its component.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). They converge in a few passes even on long chains, and never collect a group.
    """
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        large_star = links.join(
            _get_min_neighbors(links).toDF("low", "lowest"), "low", "left"
        )
        large_star = large_star.selectExpr("high", "coalesce(lowest, low) AS low")
        min_neighbors = _get_min_neighbors(large_star)
        sibling_links = (
            large_star.join(min_neighbors, "high")
            .filter("low != lowest")
            .select("low", "lowest")
        )
        links = materialize(
            min_neighbors.union(sibling_links).toDF("high", "low").distinct(), "links"
        )
    return links


def _get_min_neighbors(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("high").agg(F.min("low").alias("lowest")), "lowest"
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select("high").union(links.select("low").distinct())
    return endpoints.groupBy("high").count().filter("count > 1").isEmpty()
