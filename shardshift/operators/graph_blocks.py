"""Per-block graph algorithms that run on executors. ``graph`` builds the blocks and merges their results.

Each block is passed as rows: ``parent`` is set for edges and null for nodes and search seeds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of (origin, edge) pairs that one search can visit, which bounds its memory use.
_SEARCH_PAIRS = 20_000_000

# Rank encodings: level only; level, path root and position within the level; or level and full path.
LEVEL, PLACE, TRAIL = "level", "place", "trail"
# Maximum depth of a fully stored path. Deeper nodes are deferred until their paths are compacted to row numbers.
TRAIL_LEVELS = 32


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by block into tables that contain only complete blocks."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_block_start)])
            buffer = []
        buffer.append(batch.slice(last_block_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def walk(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Run a breadth-first search from the seeds of many origins at once, yielding ``(origin, node, hops)``."""
    seeds, edges = _split_nodes_and_edges(
        rows.sort_by([("parent", "ascending"), ("origin", "ascending")])
    )
    if not len(seeds):
        return
    ids, (seed_node, parent, child) = _encode_dense_ids(
        seeds["node"], edges["parent"], edges["node"]
    )
    origins, (seed_origin,) = _encode_dense_ids(seeds["origin"])
    edge_offsets = np.searchsorted(parent, np.arange(len(ids) + 1))
    batch_size = max(1, _SEARCH_PAIRS // (len(edges) + 1))
    split_indices = np.searchsorted(
        seed_origin, np.arange(batch_size, len(origins), batch_size)
    )

    # Encode each (origin, node) pair as a single integer.
    seed_pairs = seed_origin * len(ids) + seed_node
    seed_hops = seeds["hops"].to_numpy()
    for pairs, pair_hops in zip(
        np.split(seed_pairs, split_indices), np.split(seed_hops, split_indices)
    ):
        visited = frontier = np.empty(0, np.int64)
        hops = pair_hops.min()
        max_seed_hops = pair_hops.max()
        while frontier.size or hops <= max_seed_hops:
            frontier = np.setdiff1d(
                np.union1d(frontier, pairs[pair_hops == hops]),
                visited,
                assume_unique=True,
            )
            visited = np.concatenate([visited, frontier])
            origin, node = np.divmod(frontier, len(ids))
            distance = np.full(len(node), hops, np.int32)
            yield pa.record_batch(
                {"origin": origins[origin], "node": ids[node], "hops": distance}
            )

            source, edge = _get_outgoing_edges(edge_offsets, node)
            frontier = origin[source] * len(ids) + child[edge]
            hops += 1


def rank(rows: pa.Table, form: str) -> Iterator[pa.RecordBatch]:
    """Rank every node whose parents can all be resolved, yielding ``(scope, node, block, rank, settled)``.

    At each level, resolved nodes send their ranks to their children. Once a node has a message from every
    parent, it extends the highest rank received. A node that depends on another block is emitted with its
    highest rank so far, which becomes its input ``rank`` in the next pass.
    """
    nodes, edges = _split_nodes_and_edges(
        rows.sort_by([(name, "ascending") for name in ("scope", "parent", "node")])
    )
    parent, child = _get_endpoint_indices(nodes, edges)
    edge_offsets = np.searchsorted(parent, np.arange(len(nodes) + 1))
    ids = nodes["node"].to_numpy()
    input_ranks = nodes["rank"].fill_null([-1]).combine_chunks()
    values = input_ranks.values.to_numpy()
    offsets = input_ranks.offsets.to_numpy()[:-1]
    input_levels = values[offsets]
    pending_counts = np.bincount(child, minlength=len(nodes)) + 1

    history = []
    receivers = np.empty(0, np.int64)
    messages = np.empty(0, np.int64)
    level = input_levels.min()
    max_input_level = input_levels.max()
    while receivers.size or level <= max_input_level:
        width = {LEVEL: 1, PLACE: 3 if level >= 0 else 1, TRAIL: level + 2}[form]
        seeds = np.flatnonzero(input_levels == level)
        receivers = np.concatenate([receivers, seeds])
        messages = np.concatenate(
            [
                messages.reshape(-1, width),
                values[offsets[seeds, None] + np.arange(width)],
            ]
        )
        node, message_counts = np.unique(receivers, return_counts=True)
        max_ranks = messages[
            np.lexsort([*messages.T[::-1], receivers])[message_counts.cumsum() - 1]
        ]
        pending_counts[node] -= message_counts

        level += 1
        if form == TRAIL and level > TRAIL_LEVELS:
            pending_counts[node] += 1
        is_ready = pending_counts[node] == 0
        ranks = (
            max_ranks[is_ready]
            if form == LEVEL
            else np.column_stack([max_ranks[is_ready], ids[node[is_ready]]])
        )
        if form == PLACE:
            ranks = np.column_stack(
                [ranks[:, :2], np.argsort(np.lexsort(ranks.T[::-1]))]
            )
        ranks[:, 0] = level
        history += [(node[~is_ready], max_ranks[~is_ready]), (node[is_ready], ranks)]
        source, edge = _get_outgoing_edges(edge_offsets, node[is_ready])
        receivers, messages = child[edge], ranks[source]

    result = nodes.select(["scope", "node", "block"]).append_column(
        "rank", _get_latest_ranks(history)
    )
    yield from result.append_column(
        "settled", pa.array(pending_counts == 0)
    ).to_batches()


def label(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum id in its connected component, yielding ``(node, component)``."""
    nodes, edges = _split_nodes_and_edges(rows)
    ids, (_, parent, child) = _encode_dense_ids(
        nodes["node"], edges["parent"], edges["node"]
    )
    root = np.arange(len(ids))
    while (root[parent] != root[child]).any():
        low, high = np.sort([root[parent], root[child]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": ids, "component": ids[root]})


def _split_nodes_and_edges(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(rows["parent"].is_null()), rows.filter(rows["parent"].is_valid())


def _get_outgoing_edges(
    edge_offsets: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each outgoing edge of ``nodes``, return its source's index in ``nodes`` and the edge index."""
    out_degree = edge_offsets[nodes + 1] - edge_offsets[nodes]
    source = np.repeat(np.arange(len(nodes)), out_degree)
    return (
        source,
        np.arange(len(source))
        + (edge_offsets[nodes + 1] - out_degree.cumsum())[source],
    )


def _get_endpoint_indices(nodes: pa.Table, edges: pa.Table) -> list[np.ndarray]:
    """Return each edge's parent and child as row indices into ``nodes``, which must be sorted by scope and id."""
    _, (node_scope, edge_scope) = _encode_dense_ids(nodes["scope"], edges["scope"])
    ids, (node_codes, *endpoints) = _encode_dense_ids(
        nodes["node"], edges["parent"], edges["node"]
    )
    return [
        np.searchsorted(
            node_scope * len(ids) + node_codes, edge_scope * len(ids) + codes
        )
        for codes in endpoints
    ]


def _get_latest_ranks(history: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Return each node's latest rank, in node order, from ``(node indices, rank matrix)`` records."""
    nodes = np.concatenate([nodes for nodes, _ in reversed(history)])
    rank_arrays = [
        pa.ListArray.from_arrays(
            np.arange(len(ranks) + 1) * ranks.shape[1], ranks.ravel()
        )
        for _, ranks in reversed(history)
    ]
    return pa.concat_arrays(rank_arrays).take(np.unique(nodes, return_index=True)[1])


def _encode_dense_ids(*columns: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct ids across all columns, and each column encoded as indices into them."""
    ids, codes = np.unique(
        np.concatenate([column.to_numpy() for column in columns]), return_inverse=True
    )
    return ids, np.split(
        codes, np.cumsum([len(column) for column in columns[:-1]], dtype=int)
    )
