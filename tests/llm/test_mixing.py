from __future__ import annotations

from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql.functions import avg, col

from shardshift.llm import queries
from shardshift.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import assert_rows, create_df, read_records, collect_rows


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", weights.items())


def expected_source_targets(sizes, weights):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if weights[source] * rate > 3 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: weights[source] * rate for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def assert_plan_matches_weights(plan_df, docs):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_totals = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_source_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    rows = collect_rows(plan_df)
    assert Counter(row[:2] for row in rows) == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    for _, size, source_size, target, sampled_words, copies, source in rows:
        assert (source_size, target, sampled_words) == (
            sizes[source],
            pytest.approx(targets[source]),
            size * copies,
        )
        assert copies <= 3 and copies - target // max(source_size, 1) in (0, 1)
        sampled_totals[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_totals[source] - targets[source])
        <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_query_meets_source_targets(spark, sample_dir):
    assert_plan_matches_weights(
        queries.compute_source_mix(spark, sample_dir),
        read_records(sample_dir, "documents"),
    )


def test_small_sources_are_capped_at_three_epochs(spark):
    doc_counts = {"B": 1, "a": 18, "b": 300, "é": 40, None: 25}
    texts = [
        (source, "w " * (1 + i % 9))
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    texts += [("blank", None), ("blank", ""), ("b", "w\n" * 100_000)]
    docs = [
        {"doc_id": i or None, "source": source, "text": text}
        for i, (source, text) in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, text string, size string", docs)
    )
    labels_df = create_df(
        spark, "doc_id long, quality int", [(1, 1), (1, 0), (2, None), (None, 1)]
    )
    assert_plan_matches_weights(queries.plan_corpus_mix(docs_df, labels_df), docs)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS size", "1 + id % 2 * 2 AS quality"
    )

    def build_plan(df, seed=0):
        return plan_mix(
            df,
            create_weights_df(spark, {"a": 1.0}),
            budget=26_000,
            seed=seed,
            quality_col="quality",
        )

    baseline_df = build_plan(docs_df)
    skip_rates = dict(
        collect_rows(baseline_df.groupBy(col("doc_id") % 2).agg(avg(2 - col("copies"))))
    )
    assert sum(skip_rates.values()) == pytest.approx(1.4)
    assert skip_rates[1] == pytest.approx(skip_rates[0] ** 3, abs=0.03)
    assert_rows(build_plan(docs_df.repartition(7)), collect_rows(baseline_df))
    assert not build_plan(docs_df, seed=1).exceptAll(baseline_df).isEmpty()


def test_edge_case_rows_and_unreachable_budget(spark):
    rows = [
        (1, "a", 4, nan),
        (1, "a", 4, nan),
        (None, "a", None, inf),
        (2, None, -1, None),
        (3, "unweighted", 5, -2.0),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, size long, quality double", rows)
    )
    plan_df = plan_mix(
        docs_df,
        create_weights_df(spark, {"a": 1.0, None: 1.0, "absent": 9.0}),
        1e6,
        2,
        quality_col="quality",
    )
    expected = [
        (1, 4, 16.0, 8),
        (1, 4, 16.0, 8),
        (None, 0, 16.0, 0),
        (2, 0, 0.0, 0),
        (3, 5, 0.0, 0),
    ]
    assert_rows(plan_df.select("doc_id", "size", "target", "taken"), expected)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(
        mixed_df.select("doc_id", "copies"),
        [(1, "own copies")] * 4 + [(None, "own copies")] * 2,
    )


def test_empty_table(spark):
    docs_df = create_df(spark, "doc_id long, source string, size long", [])
    assert_rows(apply_mix(docs_df, plan_mix(docs_df, create_weights_df(spark, {}))), [])
