"""Summarize the failures and step durations of executed runs from the task log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from shardshift.operators.intervals import seconds_between
from shardshift.sources.fleet import HAS_ERROR

# SQLSTATE codes for "already exists". These are expected when a step is rerun and are safe to ignore.
ALREADY_EXISTS_CODES = ("42710", "42P07")

_OUTCOME_EXPR = f"""
    CASE WHEN error_code IN {ALREADY_EXISTS_CODES} THEN 'skipped'
         WHEN {HAS_ERROR} THEN 'failed'
         WHEN ended_at IS NULL THEN 'unfinished'
         ELSE 'applied' END"""


def summarize_copy_errors(tasks: DataFrame) -> DataFrame:
    """Build one error message per failed table copy, listing its failed buckets in order."""
    failure_expr = "struct(coalesce(bucket_no, 0) AS bucket_no, task_id, coalesce(error_text, error_code) AS reason)"
    details_expr = "array_join(transform(failures, f -> concat('bucket ', f.bucket_no, ': ', f.reason)), ', ')"
    return (
        tasks.filter(f"kind = 'copy' AND {HAS_ERROR}")
        .groupBy("run_id", "rel_oid")
        .agg(expr(f"sort_array(collect_list({failure_expr})) AS failures"))
        .selectExpr(
            "run_id",
            "rel_oid",
            "failures.bucket_no AS failed_buckets",
            f"concat('Parallel COPY failed: ', {details_expr}) AS message",
        )
    )


def summarize_ddl_outcomes(tasks: DataFrame) -> DataFrame:
    """Count each run's DDL steps by outcome and report the first failure other than "already exists"."""
    outcome_by_column = {
        f"{outcome}_steps": outcome
        for outcome in ("applied", "skipped", "failed", "unfinished")
    }
    return (
        tasks.filter("kind IN ('index', 'ddl', 'create_view')")
        .withColumn("outcome", expr(_OUTCOME_EXPR))
        .groupBy("run_id")
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(column)
                for column, outcome in outcome_by_column.items()
            ),
            expr(
                "min(struct(started_at, task_id, error_code)) FILTER (WHERE outcome = 'failed') AS first"
            ),
        )
        .selectExpr(
            "run_id",
            *outcome_by_column,
            "first.task_id AS first_failed_task",
            "first.error_code AS first_error_code",
        )
    )


def summarize_step_durations(tasks: DataFrame) -> DataFrame:
    """Aggregate each run's task durations by ``step`` type, plus a ``total`` row.

    ``busy_seconds`` sums the durations of finished tasks, so it can exceed ``elapsed_seconds`` when they overlap.
    """
    return (
        tasks.groupingSets([("run_id", "kind"), ("run_id",)], "run_id", "kind")
        .agg(
            expr("IF(grouping(kind) = 1, 'total', kind) AS step"),
            expr("count(*) AS tasks"),
            expr("count_if(ended_at IS NULL) AS unfinished_tasks"),
            expr(
                "coalesce(double(sum(CAST(ended_at - started_at AS decimal(20, 6)))), 0) AS busy_seconds"
            ),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "elapsed_seconds"
            ),
        )
        .drop("kind")
    )


def find_unrestored_views(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Find views that a run dropped but never recreated, and flag whether its rollback would restore them."""
    success_condition = (
        f"ended_at IS NOT NULL AND {_OUTCOME_EXPR} IN ('applied', 'skipped')"
    )
    return (
        tasks.filter(f"kind IN ('drop_view', 'create_view') AND {success_condition}")
        .groupBy("run_id", "rel_oid")
        .agg(
            expr("min(ended_at) AS dropped_at"),
            expr("any(kind = 'create_view') AS recreated"),
        )
        .filter("NOT recreated")
        .join(runs.select("run_id", "no_rollback"), "run_id", "left")
        .selectExpr(
            "run_id",
            "rel_oid AS view_oid",
            "dropped_at",
            "no_rollback IS FALSE AS auto_restore",
        )
    )
