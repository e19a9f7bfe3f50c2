"""Exact top-k vector search with pruning based on segment statistics.

When two vectors are split into the same segments, a segment of ``n`` components contributes at least
``n * ((mean difference)^2 + (stddev difference)^2)`` to their squared distance (Hwang et al., "A Fast Nearest
Neighbor Search Algorithm by Nonlinear Embedding", 2012). Since the norms are known, this also gives an upper bound
on their inner product. Bounds are checked against each query's current k-th best score, using progressively shorter
segments, and exact scores are computed only for the pairs that pass every check.

Queries and candidates are both partitioned into blocks, and each task processes one pair of blocks. Neither side is
broadcast, so both can be arbitrarily large. Blocks are hash-partitioned by id, so frequent vectors cause no skew.

Edge cases:

- Rows with a null id, a null vector, or a null or non-finite component are dropped.
- Shorter vectors are zero-padded; an empty vector is treated as the zero vector.
- Duplicate ids keep the lexicographically smallest vector. Score ties are broken by the smaller id.
- A query with fewer than k candidates returns all of them; empty input returns no rows.
- Integer vectors get exact bigint scores, or raise an error if a score could overflow. Others get double scores.
- Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shardshift.workspace import materialize

# Vector components held by one task for each side (queries and candidates).
BLOCK_COMPONENTS = 1 << 20
# Query batch size and maximum candidate batch size.
_STEP_QUERIES, _STEP_CANDIDATES = 256, 2048
# Bounds are computed as doubles. This tolerance, relative to the squared norms, far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-10


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top k candidates per query: ``query_id``, ``rank`` (1-based), the candidate's id and ``score``.

    :param metric: ``inner_product`` (highest first) or ``squared_distance`` (lowest first).
    """
    if metric not in ("inner_product", "squared_distance") or k < 1:
        raise ValueError(
            "metric must be inner_product or squared_distance, and k at least 1"
        )
    by_distance = metric == "squared_distance"
    element_types = (
        df.select(vector_col).schema[0].dataType.elementType
        for df in (queries, candidates)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, query_count, query_width = _select_valid_vectors(
        queries, id_col, vector_col, numeric_type
    )
    candidates, candidate_count, candidate_width = _select_valid_vectors(
        candidates, id_col, vector_col, numeric_type
    )

    width = max(query_width, candidate_width)
    grid_rows = max(1, ceil(query_count * width / block_components))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid_cols = max(
        ceil(parallelism / grid_rows), ceil(candidate_count * width / block_components)
    )

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        batches = _search(
            _VectorBlock(query_table, width),
            _VectorBlock(candidate_table, width),
            k,
            by_distance,
            exclude_own_id,
        )
        cost_type = query_table["vector"].type.value_type
        return pa.Table.from_batches(
            batches,
            pa.schema({"query_id": pa.int64(), "id": pa.int64(), "cost": cost_type}),
        )

    cells = _group_by_grid_cell(queries, "row", grid_rows, "column", grid_cols).cogroup(
        _group_by_grid_cell(candidates, "column", grid_cols, "row", grid_rows)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "id"))
    score = col("cost") if by_distance else 0 - col("cost")
    return (
        cells.applyInArrow(search_cell, f"query_id long, id long, cost {numeric_type}")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id_col), score.alias("score"))
    )


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment, scaled by the square root of the segment size.

    Each output row has the same norm as its vector, and distances between rows are lower bounds on vector distances.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sums_of_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sums_of_squares)])


def _select_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> tuple[DataFrame, int, int]:
    """Return the valid ``(id, vector)`` rows deduplicated by id, their count, and the maximum dimension."""
    rows = rows.select(
        col(id_col).cast("long"), col(vector_col).cast(f"array<{numeric_type}>")
    ).toDF("id", "vector")
    rows = rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    rows = materialize(
        rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )
    count, width = rows.agg(F.count("*"), F.max(size("vector"))).first()
    return rows, count, width or 1


def _group_by_grid_cell(
    vectors: DataFrame,
    hash_axis: str,
    n_blocks: int,
    replica_axis: str,
    n_replicas: int,
):
    """Group vectors by grid cell, hash-partitioning them along one axis and replicating them along the other."""
    partitioned = vectors.withColumn(
        hash_axis, pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )
    return partitioned.withColumn(
        replica_axis, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).groupBy("row", "column")


class _VectorBlock:
    """A matrix of vectors, with their squared norms and coarse-to-fine segment statistics."""

    def __init__(self, rows: pa.Table, width: int):
        components = pc.list_flatten(rows["vector"]).to_numpy()
        sizes = pc.list_value_length(rows["vector"]).to_numpy()
        self.ids = rows["id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), components.dtype)
        self.vectors[np.arange(width) < sizes[:, None]] = components

        float_vectors = self.vectors.astype(float)
        self.norms = (float_vectors**2).sum(axis=1)
        segment_lengths = [width]
        while segment_lengths[-1] > 2:
            segment_lengths.append(max(2, segment_lengths[-1] // 4))
        self.levels = [
            compute_segment_statistics(float_vectors, length)
            for length in segment_lengths
        ]


def _search(
    queries: _VectorBlock,
    offered: _VectorBlock,
    k: int,
    by_distance: bool,
    exclude_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the k lowest-cost candidates per query. Cost is the squared distance or the negated inner product."""
    for query_start in range(0, len(queries.ids), _STEP_QUERIES):
        query_batch = np.arange(
            query_start, min(query_start + _STEP_QUERIES, len(queries.ids))
        )
        best = query_batch[:0], offered.ids[:0], np.empty(0, queries.vectors.dtype)
        thresholds = np.full(len(query_batch), np.inf)
        start = 0
        while start < len(offered.ids):
            # Start with small batches, because nothing can be pruned until each query has k results.
            candidate_batch = np.arange(
                start,
                min(start + min(max(start, 2 * k), _STEP_CANDIDATES), len(offered.ids)),
            )
            start += len(candidate_batch)
            query, candidate = _prune_candidate_pairs(
                queries, query_batch, thresholds, offered, candidate_batch, by_distance
            )
            if exclude_own_id:
                query, candidate = np.array([query, candidate])[
                    :, queries.ids[query] != offered.ids[candidate]
                ]
            scored_pairs = (
                query,
                offered.ids[candidate],
                _costs(queries, query, offered, candidate, by_distance),
            )

            query, ids, costs = map(np.concatenate, zip(best, scored_pairs))
            order = np.lexsort([ids, costs, query])
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            best = tuple(column[order[rank < k]] for column in (query, ids, costs))
            kth_indices = order[rank == k - 1]
            thresholds[query[kth_indices] - query_start] = costs[kth_indices]
        yield pa.record_batch(
            [queries.ids[best[0]], *best[1:]], ["query_id", "id", "cost"]
        )


def _prune_candidate_pairs(
    queries: _VectorBlock,
    query_batch: np.ndarray,
    thresholds: np.ndarray,
    offered: _VectorBlock,
    candidate_batch: np.ndarray,
    by_distance: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose cost lower bound is within the query's threshold at every resolution."""
    keep_mask = np.ones((len(query_batch), len(candidate_batch)), bool)
    for query_level, candidate_level in zip(queries.levels, offered.levels):
        norms = queries.norms[query_batch, None] + offered.norms[candidate_batch]
        products = query_level[query_batch] @ candidate_level[candidate_batch].T
        lower_bound = norms - 2 * products if by_distance else -products
        keep_mask &= lower_bound - _ROUNDING_TOLERANCE * norms <= thresholds[:, None]
        row_mask = keep_mask.any(axis=1)
        col_mask = keep_mask.any(axis=0)
        query_batch = query_batch[row_mask]
        thresholds = thresholds[row_mask]
        candidate_batch = candidate_batch[col_mask]
        keep_mask = keep_mask[row_mask][:, col_mask]
    row_indices, col_indices = np.nonzero(keep_mask)
    return query_batch[row_indices], candidate_batch[col_indices]


def _costs(
    queries: _VectorBlock,
    query: np.ndarray,
    offered: _VectorBlock,
    candidate: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    costs = np.empty(len(query), queries.vectors.dtype)
    l2_norms = np.sqrt([queries.norms[query], offered.norms[candidate]])
    upper_bound = l2_norms.sum(axis=0) ** 2 if by_distance else l2_norms.prod(axis=0)
    if (
        costs.dtype.kind == "i"
        and upper_bound.max(initial=0) * (1 + _ROUNDING_TOLERANCE) >= 2.0**63
    ):
        raise OverflowError(
            "Scores of these integer vectors may not fit in a bigint; pass them as doubles"
        )
    chunk_size = max(1, BLOCK_COMPONENTS // 8 // queries.vectors.shape[1])
    for start in range(0, len(query), chunk_size):
        chunk = slice(start, start + chunk_size)
        query_vectors = queries.vectors[query[chunk]]
        candidate_vectors = offered.vectors[candidate[chunk]]
        costs[chunk] = (
            (query_vectors - candidate_vectors) ** 2
            if by_distance
            else -query_vectors * candidate_vectors
        ).sum(axis=1)
    return costs
