"""Tests for the shared workspace directory and behavior common to all queries."""

from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from shardshift import workspace
from shardshift.cli import main
from shardshift.queries import get_all_queries
from tests import awkward_fleet
from tests.support import assert_rows, get_physical_plan

# These queries report on a fixed list of tables, columns or buckets, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_dry_run": 7,
    "copy_by_size": 8,
    "bucket_row_counts": 28,
    "verify_row_counts": 1,
    "not_null_violations": 8,
    "analyze_columns": 10,
    "analyze_distinct_estimates": 11,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward_fleet.write(tmp_path_factory.mktemp("empty"), seed=None)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        workspace.shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_cluster_session({}))


def test_local_session_without_checkpoint_dir_creates_temp_dir_once(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert {workspace.shared_folder(session) for _ in range(2)} == set(
        map(str, tmp_path.iterdir())
    )
    assert len(checkpoint_dirs) == 2


def input_files_exist(df) -> bool:
    return all(Path.from_uri(file).exists() for file in df.inputFiles())


def test_materialize_step_removes_only_its_own_intermediate_tables(spark, tmp_path):
    tables = {"earlier": workspace.materialize(spark.range(10), "earlier")}

    def inner_step():
        tables["inner working"] = workspace.materialize(
            tables["earlier"].filter("id > 1"), "working"
        )
        return tables["inner working"]

    def outer_step():
        tables["working"] = workspace.materialize_step(inner_step, "working")
        tables["named"] = workspace.write_and_read_parquet(
            tables["working"], str(tmp_path / "named")
        )
        return tables["working"].filter("id < 5")

    tables["result"] = workspace.materialize_step(outer_step, "result")
    assert {name for name, df in tables.items() if input_files_exist(df)} == {
        "earlier",
        "named",
        "result",
    }
    assert_rows(tables["result"], [(2,), (3,), (4,)])


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        workspace.ensure_min_partitions(spark.range(0, 1000, 1, 2 * parallelism))
    )
    assert (
        workspace.ensure_min_partitions(
            spark.range(0, 1000, 1, 1)
        ).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize("name", get_all_queries())
def test_every_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        get_all_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_query_does_not_overwrite_existing_output(spark, sample_dir, tmp_path):
    command = [
        "query",
        "verify_row_counts",
        "--data",
        sample_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    assert [main(command, spark), main(command, spark)] == [0, 1]
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1
