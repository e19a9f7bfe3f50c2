"""Join streaming polls to a task log that is still being appended to."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from shardshift.sources.files import read_text, remove_folder, write_text

TASKS_PER_GROUP = 1_000_000


@dataclass(frozen=True)
class TaskLog:
    """The source of task records for a stream.

    :param read: returns the current snapshot of the log. Called for every batch.
    :param lag_seconds: maximum delay between a task's first poll and its log entry. Every poll is retried
        in each batch during this window, since it may match several tasks. Use 0 if the log is complete.
    :param expected_tasks: expected final row count of the log; defaults to its current row count.
    """

    read: Callable[[], DataFrame]
    lag_seconds: float = 300
    expected_tasks: int | None = None

    def run_groups(self) -> int:
        """Return the number of run buckets for a live table, sized to limit rewrites for batches with few runs."""
        return 1 + (self.expected_tasks or self.read().count()) // TASKS_PER_GROUP


class PollMatcher:
    """Joins each micro-batch of polls to the task log and passes it to a sink, which must be idempotent per poll.

    :param match: joins tasks and polls.
    """

    def __init__(
        self,
        log: TaskLog,
        match: Callable[[DataFrame, DataFrame], DataFrame],
        sink: Callable[[DataFrame, int], None],
        checkpoint: str,
    ):
        self._log = log
        self._match = match
        self._sink = sink
        self._checkpoint = checkpoint
        self._pointer = f"{checkpoint}/waiting/current.json"
        self._written: str | None = None

    def writer(self, polls_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that resumes from the checkpoint. The caller sets a trigger and calls ``start``."""
        return polls_df.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, now = batch_df.sparkSession, time.time()
        polls_df = batch_df.withColumn("arrived", lit(now))
        if pointer := read_text(spark, self._pointer):
            polls_df = polls_df.union(
                spark.read.schema(polls_df.schema).parquet(
                    f"{self._checkpoint}/{json.loads(pointer)}"
                )
            )
        tasks_df = self._log.read().join(
            polls_df.select("run_id").distinct(), "run_id", "semi"
        )
        self._sink(self._match(tasks_df, polls_df), batch_id)
        if pointer or self._log.lag_seconds:
            self._keep_waiting(
                polls_df.filter(col("arrived") > now - self._log.lag_seconds)
            )

    def _keep_waiting(self, pending_df: DataFrame) -> None:
        """Atomically replace the buffer of pending polls, deleting the previous one if this instance wrote it."""
        spark = pending_df.sparkSession
        buffer_dir = f"waiting/{uuid.uuid4().hex[:12]}"
        pending_df.write.parquet(f"{self._checkpoint}/{buffer_dir}")
        write_text(spark, self._pointer, json.dumps(buffer_dir))
        previous_dir, self._written = self._written, buffer_dir
        if previous_dir:
            remove_folder(spark, f"{self._checkpoint}/{previous_dir}")
