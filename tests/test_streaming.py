"""Streaming results match the batch SQL regardless of poll arrival order or job restarts."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shardshift.cli import main
from shardshift.queries.sql import expand_subqueries
from shardshift.sources.fleet import Fleet
from shardshift.streaming import live_table, progress
from shardshift.streaming.live_table import LiveTable, read_live_table
from shardshift.streaming.matching import TASKS_PER_GROUP, TaskLog
from tests.support import assert_matches_sql


class PollFeed:
    """Feeds the edge-case fleet's out-of-order polls to a stream in four chunks, indexed 0 to 3."""

    def __init__(self, spark, data_dir, base_dir):
        self.spark, self.data_dir = spark, data_dir
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.checkpoint = base_dir / "checkpoint"
        self.inbox.mkdir()

    def deliver(self, *chunk_ids: int) -> None:
        polls = pq.read_table(f"{self.data_dir}/progress_polls.parquet")
        size = -(-len(polls) // 4)
        for chunk_id in chunk_ids:
            pq.write_table(
                polls.slice(chunk_id * size, size),
                self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
            )

    def run(self, job, *chunk_ids: int, log: TaskLog | None = None) -> None:
        self.deliver(*chunk_ids)
        polls = progress.read_poll_stream(
            self.spark, str(self.inbox), files_per_batch=1
        )
        log = log or TaskLog(
            lambda: Fleet.read(self.spark, self.data_dir).tasks, lag_seconds=0
        )
        writer = job(log, polls, str(self.output), str(self.checkpoint))
        writer.trigger(availableNow=True).start().awaitTermination()

    def table(self):
        return read_live_table(self.spark, str(self.output))

    def parts(self) -> dict[str, str]:
        return json.loads((self.output / "_current.json").read_text())["parts"]

    def assert_copy_progress(self) -> None:
        batch_sql = "SELECT task_id, side, rows_done, status, failed FROM {{copy_progress}} WHERE side <> 'none'"
        assert_matches_sql(
            self.table().drop("polled_at"), self.data_dir, expand_subqueries(batch_sql)
        )


@pytest.fixture
def feed(spark, awkward_dir, tmp_path) -> PollFeed:
    return PollFeed(spark, awkward_dir, tmp_path)


def test_copy_progress_handles_restarts_and_duplicate_files(feed):
    feed.run(progress.follow_copies)
    assert feed.table().isEmpty()
    feed.run(progress.follow_copies, 3, 0)
    feed.run(progress.follow_copies, 2, 3, 1)
    feed.assert_copy_progress()


@pytest.mark.parametrize("failing_step", ["_publish", "_expire"])
def test_batch_is_replayed_after_failure_before_or_after_commit(feed, failing_step):
    feed.run(progress.follow_copies, 0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, failing_step, lambda *_: 1 / 0)
        feed.run(progress.follow_copies, 1)
    assert feed.table().groupBy("task_id").count().filter("count > 1").isEmpty()
    feed.run(progress.follow_copies, 2, 3)
    feed.assert_copy_progress()


def test_job_expires_only_its_own_superseded_versions(feed, monkeypatch):
    monkeypatch.setattr(live_table, "KEPT_BATCHES", 0)
    feed.run(progress.follow_copies, 0)
    feed.run(progress.follow_copies, 1, 2, 3)
    partition_dirs = {
        str(path.relative_to(feed.output)) for path in feed.output.glob("*/folder=*")
    }
    assert {folder[:7] for folder in partition_dirs - set(feed.parts().values())} == {
        "batch-0"
    }
    feed.assert_copy_progress()


def test_batch_rewrites_only_affected_partitions(feed):
    tasks = Fleet.read(feed.spark, feed.data_dir).tasks
    feed.run(
        progress.follow_copies,
        0,
        log=TaskLog(lambda: tasks, 0, expected_tasks=7 * TASKS_PER_GROUP),
    )
    parts_before = feed.parts()
    run_id = tasks.join(feed.table(), "task_id").first().run_id
    polls = pq.read_table(
        f"{feed.data_dir}/progress_polls.parquet", filters=[("run_id", "=", run_id)]
    )
    pq.write_table(polls, feed.inbox / "one_run.parquet")
    feed.run(progress.follow_copies)
    changed_groups = {
        part.split("-")[1]
        for part, folder in feed.parts().items()
        if parts_before.get(part) != folder
    }
    assert len(changed_groups) == 1 < len({part.split("-")[1] for part in parts_before})


def test_late_arriving_tasks_match_earlier_polls_across_restart(feed):
    tasks = Fleet.read(feed.spark, feed.data_dir).tasks
    feed.run(
        progress.follow_copies,
        0,
        1,
        log=TaskLog(lambda: tasks.filter("task_id % 3 = 0")),
    )
    # The task log is read once at startup and once per batch, so only the last batch sees every task.
    log_snapshots = iter([tasks.filter("task_id % 3 < 2")] * 2 + [tasks])
    feed.run(progress.follow_copies, 2, 3, log=TaskLog(lambda: next(log_snapshots)))
    feed.assert_copy_progress()


def test_cli_index_progress_matches_batch_sql(feed):
    paths = {
        "data": feed.data_dir,
        "polls": feed.inbox,
        "output": feed.output,
        "checkpoint": feed.checkpoint,
    }
    command = [
        "watch",
        "indexes",
        "--once",
        *(f"--{name}={path}" for name, path in paths.items()),
    ]
    for chunk_ids in ((2, 1), (0, 3)):
        feed.deliver(*chunk_ids)
        assert main(command, feed.spark) == 0
    batch_sql = """
        SELECT task_id, rows_done, rows_total
        FROM {{index_build_progress}} SEMI JOIN (FROM {{_task_polls}} WHERE side = 'dst') USING (task_id)"""
    assert_matches_sql(
        feed.table().drop("polled_at", "phase"),
        feed.data_dir,
        expand_subqueries(batch_sql),
    )


def test_each_failed_bucket_alerts_once_on_error_arrival(feed):
    feed.run(progress.alert_on_copy_failures, 0)
    initial_alert_count = progress.read_alerts(feed.spark, str(feed.output)).count()
    feed.run(progress.alert_on_copy_failures, 1, 0, 2, 3)
    alerts = progress.read_alerts(feed.spark, str(feed.output))
    batch_sql = """
        SELECT task_id, run_id, rel_oid
        FROM run_tasks SEMI JOIN (FROM {{_task_polls}} WHERE status = 'ERROR') USING (task_id) WHERE kind = 'copy'"""
    assert_matches_sql(
        alerts.drop("message"), feed.data_dir, expand_subqueries(batch_sql)
    )
    assert 0 < initial_alert_count < alerts.count()
