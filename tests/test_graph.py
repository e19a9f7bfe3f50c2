"""Tests comparing graph operators with reference implementations on single-block and multi-block graphs."""

from __future__ import annotations

import random
from itertools import batched, pairwise

import pytest

from shardshift.operators import graph_blocks
from shardshift.operators.graph import BLOCK_ROWS, Graph, get_topological_order
from shardshift.operators.numbering import add_row_numbers
from tests.support import assert_rows, create_df, collect_rows, settings

BLOCK_SIZES = pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 25])


@pytest.fixture(autouse=True)
def small_batches(spark, monkeypatch):
    """Force blocks to span multiple Arrow batches and searches to process origins in small batches."""
    monkeypatch.setattr(graph_blocks, "_SEARCH_PAIRS", 500)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def random_graph(seed: int, cycles: int = 0) -> tuple[list[int], list[tuple[int, int]]]:
    """Generate a five-layer graph with unordered IDs, a hub, duplicate edges, a self-loop and dangling edges."""
    rng = random.Random(seed)
    nodes = rng.sample(range(-50, 2**40, 2**32 + 1), 60)
    edges = [
        (rng.randrange(i // 12 * 12), i)
        for i in range(12, 60)
        for _ in range(rng.randint(0, 2))
    ]
    edges += [(0, i) for i in range(12, 60, 3)] + edges[:5] + [(7, 7)]
    edges += [(child, parent) for parent, child in rng.sample(edges[:20], cycles)]
    return nodes, [(nodes[src], nodes[dst]) for src, dst in edges] + [
        (1, nodes[3]),
        (nodes[3], 2),
    ]


def build(
    spark, graphs: dict[int, tuple], block_rows: int, scoped: bool = False
) -> Graph:
    nodes = [
        (scope, node, node % 3)
        for scope, (scope_nodes, _) in graphs.items()
        for node in scope_nodes
    ]
    edges = [
        (scope, *edge)
        for scope, (_, scope_edges) in graphs.items()
        for edge in scope_edges
    ]
    return Graph.build(
        create_df(spark, "run long, node long, district long", nodes),
        create_df(spark, "run long, parent long, node long", edges),
        near=["run", "district"],
        scope="run" if scoped else None,
        block_rows=block_rows,
    )


def build_parent_map(nodes, edges) -> dict[int, set[int]]:
    return {
        node: {src for src, dst in edges if dst == node != src and src in nodes}
        for node in nodes
    }


def compute_hop_distances(start_nodes, parent_map) -> dict[int, int]:
    hops = dict.fromkeys(start_nodes, 1)
    while frontier := {
        node
        for node, parents in parent_map.items()
        if node not in hops and parents & hops.keys()
    }:
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


def compute_topological_levels(parent_map) -> dict[int, int]:
    """Return the level of each node enqueued by Kahn's algorithm, in enqueue order."""
    levels: dict[int, int] = {}
    for num_dequeued in range(len(parent_map) + 1):
        dequeued = set(list(levels)[:num_dequeued])
        for node in sorted(parent_map.keys() - levels.keys()):
            if parent_map[node] <= dequeued:
                levels[node] = max(
                    (levels[parent] + 1 for parent in parent_map[node]), default=0
                )
    return levels


@BLOCK_SIZES
def test_reach_finds_shortest_paths_through_cycles(spark, block_rows):
    nodes, edges = random_graph(1, cycles=3)
    starts = {origin: [nodes[0], nodes[origin]] for origin in range(60)}
    starts_df = create_df(
        spark,
        "origin long, node long",
        [(o, n) for o, ns in starts.items() for n in ns] + [(99, 1)],
    )
    expected = [
        (o, *hop)
        for o, ns in starts.items()
        for hop in compute_hop_distances(ns, build_parent_map(nodes, edges)).items()
    ]
    assert_rows(
        build(spark, {0: (nodes, edges)}, block_rows).reach(starts_df), expected
    )


def test_single_block_search_is_not_materialized(spark):
    graph = build(spark, {1: ([1, 2, 3], [(1, 2), (3, 4)]), 2: ([4], [])}, BLOCK_ROWS)
    reachable_df = graph.reach_in_passing(
        create_df(spark, "origin long, node long", [(7, 1), (8, 3)])
    )
    assert_rows(reachable_df, [(7, 1, 1), (7, 2, 2), (8, 3, 1), (8, 4, 2)])
    materialized_paths = [
        path for path in reachable_df.inputFiles() if "/reached-" in path
    ]
    assert collect_rows(
        spark.read.parquet(*materialized_paths).select("origin").distinct()
    ) == [(8,)]


@BLOCK_SIZES
def test_levels_are_null_for_cycle_nodes_and_descendants(spark, block_rows):
    nodes, edges = random_graph(2, cycles=2)
    levels = compute_topological_levels(build_parent_map(nodes, edges))
    assert 0 < len(levels) < len(nodes)
    assert_rows(
        build(spark, {0: (nodes, edges)}, block_rows).levels(),
        [(0, n, levels.get(n)) for n in nodes],
    )


@BLOCK_SIZES
def test_topological_order_matches_kahns_algorithm_and_skips_cyclic_scopes(
    spark, block_rows
):
    graphs = {
        1: random_graph(3),
        2: random_graph(4),
        3: random_graph(3, cycles=1),
        4: ([5], []),
    }
    expected = [
        (scope, node, level, position, len(graphs[scope][0]))
        for scope in (1, 2, 4)
        for position, (node, level) in enumerate(
            compute_topological_levels(build_parent_map(*graphs[scope])).items(), 1
        )
    ]
    assert_rows(
        get_topological_order(build(spark, graphs, block_rows, scoped=True).ranks()),
        expected,
    )


@BLOCK_SIZES
def test_per_origin_order_includes_only_reachable_nodes(spark, block_rows):
    nodes, edges = random_graph(6)
    reversed_edges = [(child, parent) for parent, child in edges]
    graph = build(spark, {0: (nodes, reversed_edges)}, block_rows).reversed()
    reachable_df = graph.reach(
        create_df(spark, "origin long, node long", enumerate(nodes[:3]))
    )
    expected = []
    for origin, start in enumerate(nodes[:3]):
        reachable_nodes = compute_hop_distances([start], build_parent_map(nodes, edges))
        expected += [
            (origin, node, n)
            for n, node in enumerate(
                compute_topological_levels(build_parent_map(reachable_nodes, edges)), 1
            )
        ]
    assert_rows(
        get_topological_order(graph.per_origin(reachable_df).ranks()).select(
            "scope", "node", "position"
        ),
        expected,
    )


@BLOCK_SIZES
def test_connected_components_span_long_chains(spark, block_rows):
    nodes = random.Random(5).sample(range(-100, 1000), 200)
    chains = [nodes[:150], nodes[150:199], nodes[199:]]
    edges = [
        edge[:: 1 if edge[0] % 2 else -1]
        for chain in chains
        for edge in zip(chain, chain[1:])
    ]
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_rows(build(spark, {0: (nodes, edges)}, block_rows).components(), expected)


def test_deep_chain_does_not_require_one_iteration_per_hop(spark):
    chain = list(range(3000, 0, -1))
    graph = build(spark, {0: (chain, list(zip(chain, chain[1:])))}, BLOCK_ROWS)
    assert collect_rows(graph.levels().filter("node = 1")) == [(0, 1, 2999)]
    assert collect_rows(
        graph.reach(create_df(spark, "origin long, node long", [(0, 3000)])).filter(
            "node = 1"
        )
    ) == [(0, 1, 3000)]


def test_long_chain_is_ranked_in_linear_space(spark):
    nodes_df = spark.range(20_000).selectExpr(
        "id AS node", "0 AS district", "id + 1 AS parent"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}):
        ranks_df = Graph.build(nodes_df, nodes_df, near=["district"]).ranks()
    assert collect_rows(ranks_df.selectExpr("max(size(rank))")) == [(3,)]
    assert collect_rows(
        get_topological_order(ranks_df).selectExpr("count_if(position = 20000 - node)")
    ) == [(20_000,)]


def test_rank_array_length_is_bounded_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph_blocks, "TRAIL_LEVELS", 2)
    rng = random.Random(7)
    layers = list(batched(rng.sample(range(1000), 48), 6))
    edges = [
        (parent, node)
        for prev, layer in pairwise(layers)
        for node in layer
        for parent in rng.sample(prev, 2)
    ]
    edges += [
        (layers[0][0], layers[6][0]),
        (layers[2][1], layers[7][1]),
        layers[6][4:],
        layers[6][:3:-1],
    ]
    locality_keys = {
        node: depth // 2 for depth, layer in enumerate(layers) for node in layer
    }
    nodes_df = create_df(spark, "node long, district long", locality_keys.items())
    ranks_df = Graph.build(
        nodes_df, create_df(spark, "parent long, node long", edges), near=["district"]
    ).ranks()

    levels = compute_topological_levels(build_parent_map(locality_keys, edges))
    assert_rows(
        ranks_df.select("node", "level"),
        [(node, levels.get(node)) for node in locality_keys],
    )
    sorted_rows = ranks_df.dropna().orderBy("rank").collect()
    assert [row.node for row in sorted_rows] == list(levels)
    assert max(len(row.rank) for row in sorted_rows) == 4


def test_oversized_block_is_split_on_component_boundaries(spark):
    nodes_df = spark.range(120).selectExpr("id div 2 AS node", "id % 2 AS run")
    nodes_df = nodes_df.selectExpr("*", "IF(node % 6 > 0, node - 1, NULL) AS parent")
    graph = Graph.build(nodes_df, nodes_df, near=["run"], scope="run", block_rows=25)
    assert not graph.has_crossings
    expected = [
        (run, node, 1 + node % 6 * 10 + node // 6)
        for run in (0, 1)
        for node in range(60)
    ]
    assert_rows(
        get_topological_order(graph.ranks()).select("scope", "node", "position"),
        expected,
    )


@pytest.mark.parametrize(
    "starts, expected", [([], []), ([(7, 31)], [(7, 31, 1), (7, 32, 2)])]
)
def test_reach_skips_unreachable_blocks(spark, starts, expected):
    chains = {
        n: ([n, n + 1, n + 2], [(n, n + 1), (n + 1, n + 2)]) for n in range(0, 200, 10)
    }
    assert_rows(
        build(spark, chains, BLOCK_ROWS).reach(
            create_df(spark, "origin long, node long", starts)
        ),
        expected,
    )


def test_components_rejects_scoped_graphs(spark):
    with pytest.raises(ValueError, match="without scopes"):
        build(spark, {1: ([1], [])}, BLOCK_ROWS, scoped=True).components()


@pytest.mark.parametrize("window_rows", [10_000, 10])
def test_row_numbers_are_unchanged_when_skewed_group_is_range_partitioned(
    spark, window_rows
):
    group_sizes = {1: 3, 2: 2000, 3: 1}
    rows = [(group, -7 * n) for group, size in group_sizes.items() for n in range(size)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            create_df(spark, "g int, v int", rows), ["g"], ["v"], window_rows
        )
        assert_rows(
            numbered_df,
            [(g, v, group_sizes[g] + v // 7, group_sizes[g]) for g, v in rows],
        )
