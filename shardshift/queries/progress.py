"""Progress reports for executed runs, based on the task log and polled server counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardshift.operators import progress
from shardshift.plans import task_log
from shardshift.sources.fleet import Fleet


def _read_tasks_and_polls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    fleet = Fleet.read(spark, data_dir)
    return fleet.tasks, fleet.polls


def copy_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and row counts of each copy bucket."""
    return progress.compute_copy_progress(
        *_read_tasks_and_polls(spark, data_dir)
    ).select(
        "task_id",
        "side",
        "status",
        "rows_done",
        "estimated_rows",
        "rows_total",
        "bytes_pct",
        "failed",
    )


def table_copy_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall state and completion percentage of each table copy."""
    return progress.compute_table_copy_progress(
        progress.compute_copy_progress(*_read_tasks_and_polls(spark, data_dir))
    )


def copy_rate_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each copy bucket's throughput and estimated time remaining at every poll."""
    return progress.compute_copy_rates(*_read_tasks_and_polls(spark, data_dir))


def index_build_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and phase of each index build."""
    return progress.compute_index_progress(*_read_tasks_and_polls(spark, data_dir))


def copy_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error message for each table copy that has failed buckets."""
    return task_log.summarize_copy_errors(Fleet.read(spark, data_dir).tasks)


def ddl_error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's DDL steps by outcome, reporting harmless "already exists" errors separately."""
    return task_log.summarize_ddl_outcomes(Fleet.read(spark, data_dir).tasks)


def run_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration by step type and in total."""
    return task_log.summarize_step_durations(Fleet.read(spark, data_dir).tasks)


def views_left_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dropped views that a rollback or resume still has to recreate."""
    fleet = Fleet.read(spark, data_dir)
    return task_log.find_unrestored_views(fleet.tasks, fleet.runs)
