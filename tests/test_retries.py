"""Check that results are unchanged when tasks fail midway and are retried, as happens on executor loss."""

from __future__ import annotations

import threading

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shardshift import workspace
from shardshift.operators.copying import CopyOptions, copy_rows
from shardshift.sources import copy_text
from shardshift.sources.files import write_files
from shardshift.sources.warehouse import Layout
from shardshift.workspace import materialize, shared_folder
from tests.support import assert_rows, settings

ID_ROWS = [(n,) for n in range(200)]


@pytest.fixture
def flaky_ids(spark) -> DataFrame:
    """Yield ``ID_ROWS`` as a DataFrame whose tasks fail on their first attempt after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield spark.range(0, len(ID_ROWS), 1, 2).mapInArrow(
            fail_first_attempt, "id long"
        )


@pytest.mark.parametrize("threshold, layout", [(1000, None), (1, Layout(2, ("id",)))])
def test_copy_writes_each_row_exactly_once(flaky_ids, schema, threshold, layout):
    target = schema["t"].create("id long", layout)
    copy_rows(flaky_ids, target, ["id"], len(ID_ROWS), CopyOptions(threshold=threshold))
    assert_rows(target.read(), ID_ROWS)


def test_export_writes_each_line_exactly_once(spark, flaky_ids, tmp_path):
    copy_text.write_copy_text(flaky_ids, str(tmp_path / "text"))
    assert_rows(
        copy_text.read_copy_lines(spark, str(tmp_path / "text")).selectExpr(
            "bigint(copy_line)"
        ),
        ID_ROWS,
    )


def test_write_files_produces_no_duplicate_or_partial_files(flaky_ids, tmp_path):
    assert write_files(
        flaky_ids.selectExpr("string(id) AS path", "'text' AS content"), str(tmp_path)
    ) == len(ID_ROWS)
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        str(n): "text" for (n,) in ID_ROWS
    }


def test_materialize_writes_to_shared_folder(spark, flaky_ids):
    materialized_df = materialize(flaky_ids, "ids")
    assert_rows(materialized_df, ID_ROWS)
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_materialize_counts_rows_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_EVENT_SECONDS", 0.1)
    monkeypatch.setattr(
        workspace.Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert workspace.materialize_with_count(spark.range(7), "counted")[1] == 7
