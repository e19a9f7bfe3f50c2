"""Tests that a hot key with a third of the rows is split across tasks when neither join side can be broadcast."""

from __future__ import annotations

import pytest

from shardshift.operators import constraints, intervals, progress
from shardshift.plans.foreign_keys import find_migration_groups
from shardshift.sources.fleet import Fleet
from tests.support import get_physical_plan, collect_rows, settings

ROW_COUNT = 120_000


@pytest.fixture(autouse=True)
def everything_counts_as_large(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Simulate a session without the recommended settings.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.files.maxRecordsPerFile": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, conf_overrides):
        yield


def ids(spark):
    return spark.range(0, ROW_COUNT, 1, 8)


def test_find_orphans_uses_skew_join_for_hot_child_key(spark):
    child_df = ids(spark).selectExpr(
        "xxhash64(id) AS payload", "IF(id % 3 = 0, 7, id) AS parent_id"
    )
    orphans_df = constraints.find_orphans(
        child_df, ["parent_id"], ids(spark).filter("id != 5"), ["id"]
    )
    assert len(collect_rows(orphans_df)) == 1
    assert "skew=true" in get_physical_plan(orphans_df)


def test_large_migration_group_totals_use_skew_join(spark):
    relation_exprs = (
        "'r' AS relkind",
        "true AS is_colocated",
        "1L AS db_id",
        "'s' AS schema_name",
        "2L AS live_rows",
    )
    fk_exprs = "id AS con_oid", "'k' AS conname", "'f' AS contype"
    tables = {
        "cat_relations": ids(spark).selectExpr("id AS rel_oid", *relation_exprs),
        "cat_constraints": ids(spark).selectExpr(
            *fk_exprs, "id - id % 3 AS conrelid", "0L AS confrelid"
        ),
    }
    groups_df = find_migration_groups(Fleet(tables.get))
    assert (3, 0, ROW_COUNT // 3, 2 * ROW_COUNT // 3) in collect_rows(groups_df)
    assert "skew=true" in get_physical_plan(groups_df)


def create_sequential_tasks(spark, num_tasks: int, duration_seconds: int):
    """Return task and poll DataFrames for a single process, with one poll at each task's end time."""
    ts_template = f"TIMESTAMP_NTZ '1960-01-01' + make_dt_interval(0, 0, 0, {duration_seconds + 1} * id + {{}})"
    interval_exprs = (
        f"{ts_template.format(0)} AS started_at",
        f"{ts_template.format(duration_seconds)} AS ended_at",
    )
    ids_df = spark.range(0, num_tasks, 1, 8)
    tasks_df = ids_df.selectExpr(
        "id AS task_id",
        "1 AS run_id",
        "'index' AS kind",
        "9 AS dst_pid",
        *interval_exprs,
    )
    return tasks_df, ids_df.selectExpr(
        "id",
        "1 AS run_id",
        "9 AS pid",
        f"{ts_template.format(duration_seconds)} AS polled_at",
    )


def test_task_polls_avoids_cartesian_product_when_one_process_runs_all_tasks(spark):
    matched_df = progress.task_polls(
        *create_sequential_tasks(spark, ROW_COUNT, 1), "index", ["dst"]
    )
    assert collect_rows(matched_df.selectExpr("count(*)", "every(id = task_id)")) == [
        (ROW_COUNT, True)
    ]


@pytest.mark.parametrize("seconds", [3_599, 3_700, 5 * 3_600, 30 * 86_400])
def test_candidate_pairs_grow_linearly_with_long_tasks(spark, seconds):
    tasks_df, polls_df = create_sequential_tasks(spark, 4_000, seconds)
    pairs_df = intervals.get_candidate_pairs(
        polls_df, tasks_df, ["run_id"], "polled_at", "started_at", "ended_at"
    )
    [(candidate_count, match_count)] = collect_rows(
        pairs_df.selectExpr("count(*)", "count_if(id = task_id)")
    )
    assert match_count == 4_000 and candidate_count <= 2 * match_count


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle exchange in a completed, non-adaptive plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_polls_are_not_replicated_before_shuffle(spark):
    tasks_df, base_polls_df = create_sequential_tasks(spark, 1_000, 1)
    polls_df = base_polls_df.selectExpr(
        "id", "run_id", "explode(sequence(0, 9)) AS pid", "polled_at"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = progress.task_polls(tasks_df, polls_df, "index", ["dst"]).select(
            "id", "task_id"
        )
        assert sorted(collect_rows(matched_df)) == [(n, n) for n in range(1_000)]
    assert (
        max(get_shuffle_row_counts(matched_df._jdf.queryExecution().executedPlan()))
        <= polls_df.count()
    )


def test_interval_join_splits_hot_key_and_matches_mixed_length_intervals_without_duplicates(
    spark,
):
    ts_expr = "TIMESTAMP_NTZ '2001-01-01' + make_dt_interval(0, 0, 0, {})".format
    durations_expr = "explode(IF(id = 0, array(30, 90, 7200, 1000000, 200000000, NULL), array(30))) AS seconds"
    intervals_df = (
        spark.range(3)
        .selectExpr("id AS k", durations_expr)
        .selectExpr("*", f"{ts_expr(0)} AS a", f"{ts_expr('seconds')} AS b")
    )
    points_df = ids(spark).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", f"{ts_expr('id')} AS t"
    )
    counts_df = (
        intervals.join_within_interval(points_df, intervals_df, ["k"], "t", "a", "b")
        .groupBy("k", "seconds")
        .count()
    )
    hot_key_counts = {
        30: 11,
        90: 31,
        7_200: 2_401,
        **dict.fromkeys((1_000_000, 200_000_000, None), ROW_COUNT // 3),
    }
    assert set(collect_rows(counts_df)) == {
        (1, 30, 1),
        (2, 30, 1),
        *((0, *item) for item in hot_key_counts.items()),
    }
    joins = [
        line
        for line in get_physical_plan(counts_df)
        .partition("Initial Plan")[0]
        .splitlines()
        if "Join" in line
    ]
    assert joins and all("skew=true" in join for join in joins)
