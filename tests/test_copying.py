"""Tests for copying, bucketing, comparing and repairing stored tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import input_file_name

from shardshift.errors import LayoutMismatchError, PlanValidationError
from shardshift.functions.digests import checksum, digest
from shardshift.operators import compare, copying, layout
from shardshift.operators.copying import CopyOptions
from shardshift.queries import copies, integrity
from shardshift.sources.warehouse import Layout, Table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    get_physical_plan,
    read_records,
    collect_rows,
    settings,
)

KEY_VALUE_SCHEMA = "k long, v string"


def test_copy_method_depends_on_row_count():
    methods = [CopyOptions().method(n) for n in (0, 1, 99_999, 100_000)]
    assert methods == ["skip", "insert", "insert", "copy"]


def test_bucket_copy_preserves_values(spark, data_dir):
    copied_df = copies.parallel_bucket_copy(spark, data_dir)
    assert_matches_sql(copied_df.drop("bucket_no"), data_dir, "FROM ledger_entries")


@pytest.mark.parametrize("workers, per_commit", [(1, None), (4, None), (7, 3)])
def test_bucket_copy_is_balanced_and_complete_with_single_account_and_even_ids(
    spark, schema, workers, per_commit
):
    source_df = spark.range(0, 40_000, 2).selectExpr("7 AS account", "id")
    target = schema["t"].create("id long, bucket int, account int")
    copying.copy_in_buckets(
        source_df,
        target,
        ["account", "id"],
        CopyOptions(workers, 1, per_commit),
        "bucket",
    )
    sizes = copying.record_bucket_row_counts(target, "bucket")

    assert_rows(target.read().select("account", "id"), collect_rows(source_df))
    assert list(sizes.values()) == pytest.approx([20_000 / workers] * workers, rel=0.1)
    assert list(
        json.loads(target.describe().properties[copying.BUCKET_ROWS_PROPERTY]).values()
    ) == list(sizes.values())


def test_single_bucket_failure_leaves_target_empty(spark, schema):
    source_df = spark.range(100).selectExpr(
        "id AS k", "IF(id = 57, 3000000000, id) AS v"
    )
    target = schema["t"].create("k long, v int")
    with pytest.raises(Exception, match="OVERFLOW"):
        copying.copy_in_buckets(source_df, target, ["k"])
    assert target.read().isEmpty()


def test_invalid_loads_raise_validation_errors(spark, schema):
    target = schema["t"].create(KEY_VALUE_SCHEMA)
    source_df = create_df(spark, "k long, w string", [(1, "a")])
    with pytest.raises(PlanValidationError, match="no column w"):
        copying.append_by_name(source_df, target)
    with pytest.raises(PlanValidationError, match="2 columns by position, not 1"):
        copying.insert_by_position(source_df.select("k"), target)
    with pytest.raises(PlanValidationError, match="no key columns"):
        copying.copy_in_buckets(source_df, target, [])
    with pytest.raises(PlanValidationError, match="at least one worker"):
        CopyOptions(workers=0)


def test_relayout_stores_each_account_sorted_in_one_tablet(spark, data_dir):
    placement_df = copies.relayout_hash_sorted(spark, data_dir)
    expected_sql = """
        SELECT account_id, 1 AS tablets_used, count(*) AS row_count, min(entry_id) AS first_entry,
               max(entry_id) AS last_entry, true AS in_order
        FROM ledger_entries GROUP BY account_id"""
    assert_matches_sql(placement_df.drop("tablet_no"), data_dir, expected_sql)
    assert placement_df.filter("tablet_no != pmod(hash(account_id), 8)").isEmpty()


def test_skewed_tablet_is_written_by_multiple_tasks(spark, schema):
    source_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", "xxhash64(id) AS v"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        layout.write_bucketed_table(
            source_df, schema["t"], Layout(4, ("k",), ("k", "v"))
        )
    hot_key_df = schema["t"].scan().filter("k = 7")
    assert hot_key_df.select(input_file_name()).distinct().count() > 2
    assert "Bucketed: true" not in get_physical_plan(hot_key_df.groupBy("k").count())
    assert (
        layout.get_key_placement(schema["t"], "k", "v")
        .filter("NOT in_order OR tablets_used > 1")
        .isEmpty()
    )


def test_detects_unsorted_rows_within_and_across_chunks(spark, schema):
    values = {1: [1, 2, 3, 4], 2: [2, 1, 3, 4], 3: [3, 4, 1, 2]}
    df = create_df(
        spark,
        "k int, n int, v int",
        [(k, n, v) for k, vs in values.items() for n, v in enumerate(vs)],
    )
    layout.write_bucketed_table(df, schema["t"], Layout(1, ("k",), ("k", "n")))
    placement_df = layout.get_key_placement(schema["t"], "k", "v", stretch_rows=2)
    assert_rows(
        placement_df.select("k", "in_order"), [(1, True), (2, False), (3, False)]
    )


def test_verify_layout_raises_on_mismatched_or_missing_layout(schema):
    expected_layout = Layout(4, ("k",), ("k",))
    for table in (
        schema["gone"],
        schema["flat"].create(KEY_VALUE_SCHEMA),
        schema["other"].create(KEY_VALUE_SCHEMA, Layout(2, ("k",))),
    ):
        with pytest.raises(LayoutMismatchError):
            table.verify_layout(expected_layout)


def test_checksums_match_if_and_only_if_rows_match(spark, data_dir):
    counts = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate(("ledger_entries", "ledger_entries_partial")):
        for row in read_records(data_dir, table):
            counts[row["account_id"]][side][repr(row)] += 1
    expected = [
        (key, source.total(), target.total(), source == target)
        for key, (source, target) in counts.items()
    ]
    assert {row[3] for row in expected} == {True, False}
    assert_rows(
        integrity.verify_key_checksums(spark, data_dir).drop(
            "source_checksum", "target_checksum"
        ),
        expected,
    )


def test_checksums_distinguish_similar_rows(spark):
    schema_ddl = "k int, a string, b string, tags array<string>, origin struct<x: int, y: int>, labels map<int, int>"
    variants = [
        {},
        {"a": ""},
        {"b": ""},
        {"a": "ab"},
        {"a": "a", "b": "b"},
        {"a": "AB"},
        {"labels": [(1, None)]},
    ]
    variants += [
        {"tags": tags}
        for tags in (
            [],
            [None],
            [None, None],
            ["0", None],
            [None, "0"],
            [""],
            ["", ""],
            [","],
        )
    ]
    variants += [{"origin": origin} for origin in ((None, None), (1, None), (None, 1))]
    groups = [[row] for row in variants] + [[{"a": "x"}] * 2, [{"a": "y"}] * 2]
    df = create_df(
        spark,
        schema_ddl,
        [{**row, "k": k} for k, group in enumerate(groups) for row in group],
    )
    checksums_df = df.groupBy("k").agg(checksum(digest(df.drop("k").schema)))
    assert checksums_df.drop("k").distinct().count() == len(groups)


def test_diff_content_supports_key_only_tables(spark):
    source_df, target_df = (
        create_df(spark, "k int", [(k,) for k in keys])
        for keys in ([1, 2, 3], [2, 3, 3, 4])
    )
    expected = [(1, "missing", 0, []), (3, "repeated", 2, []), (4, "extra", 1, [])]
    assert_rows(compare.diff_content(source_df, target_df, ["k"]), expected)


def test_repair_syncs_target_and_is_idempotent(spark, schema):
    source_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, "same"), (2, None), (3, "twice"), (4, "new")]
    )
    target = schema["t"].create(KEY_VALUE_SCHEMA)
    copying.append_by_name(
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "same"), (2, ""), (3, "twice"), (3, "twice"), (5, "x")],
        ),
        target,
    )

    assert compare.repair(source_df, target, ["k"]).counts == {
        "kept": 1,
        "replaced": 2,
        "inserted": 1,
        "deleted": 1,
    }
    assert_rows(target.read(), collect_rows(source_df))
    assert compare.repair(source_df, target, ["k"]).counts == {
        "kept": 4,
        "replaced": 0,
        "inserted": 0,
        "deleted": 0,
    }


def test_insert_only_repair_does_not_rewrite_target(spark, schema):
    target = schema["t"].create(KEY_VALUE_SCHEMA)
    copying.append_by_name(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), target)
    original_files = set(target.read().inputFiles())
    compare.repair(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]), target, ["k"]
    )
    assert original_files < set(target.read().inputFiles())


def test_repair_does_not_shuffle_target_when_most_rows_are_missing(
    spark, schema, monkeypatch
):
    source_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "xxhash64(id) AS k", "string(id) AS v"
    )
    target = schema["t"].create(KEY_VALUE_SCHEMA)
    copying.append_by_name(
        source_df.filter("int(v) < 10000").replace("7", "stale"), target
    )
    plans = []
    original_arranged_for = copying.arranged_for

    def capture_plan(df, table):
        plans.append(get_physical_plan(df))
        return original_arranged_for(df, table)

    monkeypatch.setattr(copying, "arranged_for", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        repair_result = compare.repair(source_df, target, ["k"])
        [retained_rows_plan] = [plan for plan in plans if schema.name in plan]
        assert "hashpartitioning" not in retained_rows_plan
        repaired_df = repair_result.read_back()
        assert Counter(action for *_, action in collect_rows(repaired_df)) == {
            "kept": 9_999,
            "replaced": 1,
            "inserted": 30_000,
        }
        assert "hashpartitioning" not in get_physical_plan(repaired_df)


@pytest.mark.parametrize(
    ("held", "actions", "storage"),
    [
        ([], "inserted inserted inserted", {}),
        ([(1, "a"), (2, "b"), (3, None)], "kept kept kept", {}),
        ([(1, "a"), (2, "b"), (3, None), (4, "gone")], "kept kept kept", {}),
        ([(1, "a"), (1, "a"), (3, "")], "replaced inserted replaced", {}),
        ([(2, "b")], "inserted kept inserted", {"partition_columns": ["v"]}),
        ([(1, "a"), (2, "a")], "kept replaced inserted", {"partition_columns": ["v"]}),
        ([(1, "a"), (2, "a")], "kept replaced inserted", {"layout": Layout(2, ("k",))}),
    ],
)
def test_read_back_includes_repair_action_for_each_row(
    spark, schema, held, actions, storage
):
    source_rows = [(1, "a"), (2, "b"), (3, None)]
    target = schema["t"].create(KEY_VALUE_SCHEMA, **storage)
    copying.append_by_name(create_df(spark, KEY_VALUE_SCHEMA, held), target)
    repaired_df = compare.repair(
        create_df(spark, KEY_VALUE_SCHEMA, source_rows), target, ["k"]
    ).read_back()
    assert_rows(
        repaired_df,
        [
            (*row, action)
            for row, action in zip(source_rows, actions.split(), strict=True)
        ],
    )


@pytest.mark.parametrize("renames_done", [0, 1])
def test_interrupted_repair_preserves_target_data_and_can_be_retried(
    spark, schema, renames_done
):
    source_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")])
    stale_rows = [(1, "a"), (2, "stale")]
    target = schema["t"].create(KEY_VALUE_SCHEMA, Layout(2, ("k",)))
    copying.append_by_name(create_df(spark, KEY_VALUE_SCHEMA, stale_rows), target)
    renames = iter([Table.rename_to] * renames_done)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Table,
            "rename_to",
            lambda table, destination: next(renames)(table, destination),
        )
        compare.repair(source_df, target, ["k"])
    if not renames_done:
        assert_rows(target.read(), stale_rows)

    compare.repair(source_df, target, ["k"])
    assert_rows(target.read(), collect_rows(source_df))
    target.verify_layout(Layout(2, ("k",)))
    assert (
        spark.sql(f"SHOW TABLES IN {schema.name}").filter("NOT isTemporary").count()
        == 1
    )


def test_copy_shuffles_only_for_bucketed_target(spark, schema, monkeypatch):
    plans = []
    original_arranged_for = copying.arranged_for

    def capture_plan(df, table):
        plans.append(get_physical_plan(original_arranged_for(df, table)))
        return original_arranged_for(df, table)

    monkeypatch.setattr(copying, "arranged_for", capture_plan)
    for target in (
        schema["flat"].create(KEY_VALUE_SCHEMA),
        schema["split"].create(KEY_VALUE_SCHEMA, Layout(2, ("k",))),
    ):
        copying.copy_in_buckets(spark.range(9).selectExpr("id AS k"), target, ["k"])
    assert [plan.count("Exchange") for plan in plans] == [0, 1]
