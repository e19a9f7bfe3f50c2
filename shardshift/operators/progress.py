"""Progress metrics for copy tasks and index builds, computed from polled server counters.

Polls are matched to tasks by server process and time interval. The number of polls per task is
unbounded, so order-dependent steps run within each time slot first and then across the per-slot
aggregates. Results are unaffected by duplicate or out-of-order polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    min_by,
    try_divide,
)

from shardshift.functions.buckets import estimate_bucket_rows
from shardshift.functions.text import strip
from shardshift.operators.intervals import (
    join_within_interval,
    seconds_between,
    time_slot,
)
from shardshift.sources.fleet import HAS_ERROR

POLL_STATUS = "coalesce(nullif(status, ''), 'IN PROGRESS')"

# SQL expressions for aggregating index build polls and deriving row counts from them.
INDEX_READING = "struct(polled_at, phase, tuples_total, tuples_done, partitions_total, partitions_done, command)"
_INDEX_ESTIMATE = "greatest(total_rows, 1)"
INDEX_ROWS_TOTAL = f"greatest({_INDEX_ESTIMATE}, peak_total)"
INDEX_ROWS_DONE = f"""
    least(coalesce(latest.tuples_done, 0), IF(latest.tuples_total > 0, latest.tuples_total, {_INDEX_ESTIMATE}))"""

_COPY_READING = f"struct(polled_at, {POLL_STATUS} AS status, tuples_processed, bytes_processed, bytes_total)"


def task_polls(
    tasks: DataFrame,
    polls: DataFrame,
    kind: str,
    sides: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join polls to tasks of the given kind, adding ``task_id``, ``side`` and the task columns in ``keep``.

    ``sides`` selects the writer process (``dst``), the reader process (``src``) or both. ``polls`` may
    be a streaming DataFrame.
    """
    stack_args = ", ".join(f"'{side}', {side}_pid" for side in sides)
    task_intervals = (
        tasks.filter(col("kind") == kind)
        .selectExpr("*", f"stack({len(sides)}, {stack_args}) AS (side, pid)")
        .select("task_id", "side", "run_id", "pid", "started_at", "ended_at", *keep)
        .filter("pid IS NOT NULL")
    )
    return join_within_interval(
        polls,
        task_intervals,
        ["run_id", "pid"],
        at="polled_at",
        start="started_at",
        end="ended_at",
    )


def compute_copy_progress(tasks: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each copy task with its current state from the writer's polls, falling back to the reader's.

    A bucket is finished at its first SUCCESS; the server then resets its counters, so later polls
    are ignored.
    """
    slots = _group_copy_polls_by_slot(
        task_polls(tasks, polls, "copy", ["dst", "src"])
    ).selectExpr(
        "task_id",
        "side",
        "slot",
        "element_at(readings, -1) AS last",
        "array_max(readings.tuples_processed) AS peak",
        "array_contains(readings.status, 'ERROR') AS failed",
    )
    # 'dst' sorts before 'src', so taking the minimum side prefers the writer.
    current_state = (
        _drop_slots_after_success(slots.repartition("task_id"))
        .groupBy("task_id", "side")
        .agg(
            expr(
                "struct(max(last) AS last, max(peak) AS peak, any(failed) AS failed) AS seen"
            )
        )
        .groupBy("task_id")
        .agg(F.min("side").alias("side"), min_by("seen", "side").alias("seen"))
    )
    bytes_pct = "100D * coalesce(seen.last.bytes_processed, 0) / seen.last.bytes_total"
    return (
        tasks.filter("kind = 'copy'")
        .withColumn("estimated_rows", _estimated_rows())
        .join(current_state, "task_id", "left")
        .selectExpr(
            *tasks.columns,
            "coalesce(side, 'none') AS side",
            "coalesce(seen.last.status, 'PENDING') AS status",
            "coalesce(seen.last.tuples_processed, 0) AS rows_done",
            "estimated_rows",
            "greatest(1, estimated_rows, seen.peak) AS rows_total",
            f"IF(seen.last.bytes_total > 0, {bytes_pct}, NULL) AS bytes_pct",
            "seen.failed IS TRUE AS failed",
        )
    )


def compute_table_copy_progress(bucket_progress: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_copy_progress`` to a percentage and ``state`` per run and table."""
    state_expr = "CASE WHEN buckets_failed > 0 THEN 'failed' WHEN buckets_done = buckets THEN 'done' ELSE 'running' END"
    return (
        bucket_progress.withColumn("failed", expr(f"failed OR {HAS_ERROR}"))
        .groupBy("run_id", "rel_oid")
        .agg(
            expr("count(*) AS buckets"),
            expr(
                "count_if(NOT failed AND (status = 'SUCCESS' OR ended_at IS NOT NULL)) AS buckets_done"
            ),
            expr("count_if(failed) AS buckets_failed"),
            expr("sum(rows_done) AS rows_done"),
            expr("sum(rows_total) AS rows_total"),
        )
        .selectExpr(
            "*", "100D * rows_done / rows_total AS pct_done", f"{state_expr} AS state"
        )
    )


def compute_copy_rates(tasks: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute each copy task's throughput and ETA from consecutive polls that report a row count."""
    tasks_with_estimates = tasks.withColumn("estimated_rows", _estimated_rows())
    slots = _group_copy_polls_by_slot(
        task_polls(tasks_with_estimates, polls, "copy", ["dst"], ["estimated_rows"]),
        "estimated_rows",
    ).selectExpr(
        "task_id",
        "side",
        "slot",
        "estimated_rows",
        "element_at(readings, -1) AS last",
        "filter(readings, reading -> reading.tuples_processed IS NOT NULL) AS counted",
    )
    # Forward-fill the last reading with a row count as the baseline for the next slot's first poll.
    slot_ends = slots.selectExpr(
        "task_id", "side", "slot", "last", "try_element_at(counted, -1) AS last_counted"
    )
    baselines = _drop_slots_after_success(
        slot_ends.withColumn(
            "carried", last("last_counted", True).over(_preceding_slots_window())
        )
    )
    reading_pairs_expr = "inline(transform(counted, (now, i) -> struct(now, IF(i = 0, carried, counted[i - 1]) AS before)))"
    row_delta = expr("now.tuples_processed - before.tuples_processed")
    elapsed_seconds = seconds_between(col("before.polled_at"), col("now.polled_at"))
    return (
        slots.join(
            baselines.select("task_id", "side", "slot", "carried"),
            ["task_id", "side", "slot"],
        )
        .selectExpr("task_id", "estimated_rows", reading_pairs_expr)
        .withColumn("rate", try_divide(row_delta, elapsed_seconds))
        .selectExpr(
            "task_id",
            "now.polled_at",
            "now.tuples_processed AS rows_done",
            "rate AS rows_per_second",
            "IF(rate > 0, greatest(estimated_rows - now.tuples_processed, 0) / rate, NULL) AS eta_seconds",
        )
    )


def compute_index_progress(tasks: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each index build's processed rows, a non-decreasing total and a description of its current phase."""
    poll_summary = (
        task_polls(tasks, polls, "index", ["dst"])
        .groupBy("task_id")
        .agg(
            expr(f"max({INDEX_READING}) AS latest"),
            expr("max(tuples_total) AS peak_total"),
        )
    )
    partitions_expr = """
        IF(latest.partitions_total > 0,
           format_string('partitions %d/%d', coalesce(latest.partitions_done, 0), latest.partitions_total), NULL)"""
    details = array(
        col("latest.phase"), expr(partitions_expr), strip(col("latest.command"))
    )
    return (
        tasks.filter("kind = 'index'")
        .join(poll_summary, "task_id", "left")
        .select(
            "task_id",
            expr(f"{INDEX_ROWS_DONE} AS rows_done"),
            expr(f"{INDEX_ROWS_TOTAL} AS rows_total"),
            array_join(array_remove(details, ""), ", ").alias("detail"),
        )
    )


def _estimated_rows() -> Column:
    return estimate_bucket_rows(
        *(coalesce(name, lit(0)) for name in ("total_rows", "num_buckets", "bucket_no"))
    )


def _group_copy_polls_by_slot(polls: DataFrame, *task_columns: str) -> DataFrame:
    """Collect sorted, deduplicated ``readings`` per task, side and time slot, truncated after the first SUCCESS."""
    cutoff_expr = "coalesce(nullif(int(array_position(readings.status, 'SUCCESS')), 0), size(readings))"
    return (
        polls.groupBy("task_id", "side", time_slot(col("polled_at")).alias("slot"))
        .agg(
            expr(f"sort_array(collect_set({_COPY_READING})) AS readings"),
            *(first(name).alias(name) for name in task_columns),
        )
        .withColumn("readings", expr(f"slice(readings, 1, {cutoff_expr})"))
    )


def _preceding_slots_window():
    return (
        Window.partitionBy("task_id", "side")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _drop_slots_after_success(slots: DataFrame) -> DataFrame:
    """Drop the slots that follow one whose ``last`` reading is a SUCCESS."""
    already_finished = bool_or(col("last.status") == "SUCCESS").over(
        _preceding_slots_window()
    )
    return (
        slots.withColumn("finished", already_finished)
        .filter("finished IS NOT TRUE")
        .drop("finished")
    )
