"""Build live progress tables and failure alerts from a stream of polls and the task log.

Polls can arrive hours late and must not be dropped, so these jobs do not use watermarks. Each job builder
returns a stream writer: set a trigger, such as ``availableNow`` or a processing time, and start it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shardshift.operators.progress import (
    INDEX_READING,
    INDEX_ROWS_DONE,
    INDEX_ROWS_TOTAL,
    POLL_STATUS,
    task_polls,
)
from shardshift.session import create_local_dataframe
from shardshift.sources.fleet import SCHEMAS
from shardshift.streaming.live_table import LiveTable
from shardshift.streaming.matching import PollMatcher, TaskLog

ALERT_SCHEMA = "task_id bigint, run_id bigint, rel_oid bigint, message string"
_ALERT_MESSAGE = "COPY failed for bucket %d (pid %s, status ERROR)"


def read_poll_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream progress polls from Parquet files arriving in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS["progress_polls"]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def follow_copies(
    log: TaskLog, polls: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain a live table of each copy bucket's first SUCCESS poll, falling back to its latest poll.

    Destination polls take precedence over source polls as soon as one arrives.
    """
    poll_struct = f"struct(polled_at, coalesce(tuples_processed, 0) AS rows_done, {POLL_STATUS} AS status)"
    metrics = {}
    for side in ("dst", "src"):
        metrics |= {
            f"{side}_latest": (f"IF(side = '{side}', {poll_struct}, NULL)", "max"),
            f"{side}_success": (
                f"IF(side = '{side}' AND status = 'SUCCESS', {poll_struct}, NULL)",
                "min",
            ),
            f"{side}_error_at": (
                f"IF(side = '{side}' AND status = 'ERROR', polled_at, NULL)",
                "min",
            ),
        }
    current_poll = "coalesce(dst_success, dst_latest, src_success, src_latest)"
    report_exprs = (
        "IF(dst_latest IS NULL, 'src', 'dst') AS side",
        *(
            f"{current_poll}.{name} AS {name}"
            for name in ("polled_at", "rows_done", "status")
        ),
        f"(IF(dst_latest IS NULL, src_error_at, dst_error_at) <= {current_poll}.polled_at) IS TRUE AS failed",
    )
    match_polls = partial(task_polls, kind="copy", sides=["dst", "src"])
    table = LiveTable(
        metrics, report_exprs, path, match_polls(log.read(), polls), log.run_groups
    )
    return PollMatcher(log, match_polls, table.merge, checkpoint).writer(polls)


def follow_index_builds(
    log: TaskLog, polls: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain a live table of each index build's latest phase and row count, with a non-decreasing total."""
    metrics = {
        "total_rows": ("total_rows", "max"),
        "latest": (INDEX_READING, "max"),
        "peak_total": ("tuples_total", "max"),
    }
    report_exprs = (
        "latest.polled_at AS polled_at",
        "latest.phase AS phase",
        f"{INDEX_ROWS_DONE} AS rows_done",
        f"{INDEX_ROWS_TOTAL} AS rows_total",
    )
    match_polls = partial(task_polls, kind="index", sides=["dst"], keep=["total_rows"])
    table = LiveTable(
        metrics, report_exprs, path, match_polls(log.read(), polls), log.run_groups
    )
    return PollMatcher(log, match_polls, table.merge, checkpoint).writer(polls)


def alert_on_copy_failures(
    log: TaskLog, polls: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append one alert per copy bucket, in the batch that contains its first ERROR poll.

    The stored alerts are the only state. New alerts are deduplicated against them, so restarts are idempotent.
    """
    message_expr = f"format_string('{_ALERT_MESSAGE}', coalesce(bucket_no, 0) + 1, coalesce(string(dst_pid), 'None'))"

    def append_new_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        alerts_df = batch_df.selectExpr(
            "task_id", "run_id", "rel_oid", f"{message_expr} AS message"
        ).distinct()
        alerts_df.join(
            read_alerts(batch_df.sparkSession, path), "task_id", "anti"
        ).write.mode("append").parquet(path)

    create_local_dataframe(polls.sparkSession, [], ALERT_SCHEMA).write.mode(
        "ignore"
    ).parquet(path)
    match_polls = partial(
        task_polls,
        kind="copy",
        sides=["dst", "src"],
        keep=["rel_oid", "bucket_no", "dst_pid"],
    )
    errors_df = polls.filter("status = 'ERROR'").select("run_id", "pid", "polled_at")
    return PollMatcher(log, match_polls, append_new_alerts, checkpoint).writer(
        errors_df
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts committed so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(path)
