from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from shardshift.llm import queries, vector_search
from shardshift.llm.vector_search import compute_segment_statistics, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df


def vectors(spark, rows, kind="double"):
    return with_conflicting_columns(
        create_df(spark, f"vec_id long, embedding array<{kind}>", rows)
    )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("block_components", [1 << 20, 2_000])
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, metric, block_components
):
    matrix = np.random.default_rng(0).integers(-3, 4, (900, 13))
    matrix[::3] = matrix[0]
    expected = []
    for query_id in range(0, 900, 2):
        scores = (
            matrix @ matrix[query_id]
            if metric == "inner_product"
            else ((matrix - matrix[query_id]) ** 2).sum(axis=1)
        )
        order = np.argsort(
            -scores if metric == "inner_product" else scores, kind="stable"
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(order[order != query_id][:5], 1)
        ]
    vectors_df = vectors(spark, enumerate(matrix.tolist()), "int")
    assert_rows(
        top_k(
            vectors_df.filter("vec_id % 2 = 0"),
            vectors_df,
            5,
            metric,
            block_components=block_components,
        ),
        expected,
    )


def test_lower_bounds_tighten_and_never_exceed_exact_distance():
    left, right = np.random.default_rng(1).normal(size=(2, 500, 50))
    bounds = [
        (
            (compute_segment_statistics(left, n) - compute_segment_statistics(right, n))
            ** 2
        ).sum(axis=1)
        for n in (50, 16, 4, 2)
    ]
    assert (np.diff([*bounds, ((left - right) ** 2).sum(axis=1)], axis=0) > -1e-9).all()


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(4_000, 64)).cumsum(axis=1)
    table = pa.table(
        {"id": np.arange(len(random_walks)), "vector": random_walks.tolist()}
    )
    pair_counts = []
    original_costs = vector_search._costs
    monkeypatch.setattr(
        vector_search,
        "_costs",
        lambda *args: pair_counts.append(len(args[1])) or original_costs(*args),
    )
    list(
        vector_search._search(
            vector_search._VectorBlock(table[:50], 64),
            vector_search._VectorBlock(table, 64),
            5,
            True,
            True,
        )
    )
    assert sum(pair_counts) < 0.03 * 50 * len(random_walks)


def test_edge_case_rows(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [nan, 1.0]),
        (8, [-inf, 1.0]),
    ]
    vectors_df = vectors(
        spark,
        [
            (1, [1.0, 2.0]),
            (2, [3.0]),
            (3, []),
            (4, [0.5, 0.5]),
            (4, [0.5, 0.5]),
            *invalid_rows,
        ],
    )
    result_df = top_k(
        vectors_df.filter("vec_id NOT BETWEEN 2 AND 4 OR vec_id IS NULL"), vectors_df
    )
    assert_rows(result_df, [(1, 1, 2, 3.0), (1, 2, 4, 1.5), (1, 3, 3, 0.0)])
    assert_rows(top_k(vectors_df.limit(0), vectors_df), [])
    assert_rows(top_k(vectors_df, vectors_df.limit(0)), [])


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = vectors(
        spark, [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])], "long"
    )
    assert_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, k=1), [(1, 1, 3, 2**60 + 3)]
    )


def test_large_components_raise_only_when_scores_may_overflow(spark):
    vectors_df = vectors(spark, [(1, [2**40]), (2, [3]), (3, [2**40])], "long")
    assert_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df.filter("vec_id < 3")),
        [(1, 1, 2, 3 * 2**40)],
    )
    with pytest.raises(Exception, match="may not fit"):
        top_k(vectors_df, vectors_df).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.find_nearest_neighbours(spark, sample_dir),
        sample_dir,
        queries.NEAREST_NEIGHBOURS_SQL,
    )
