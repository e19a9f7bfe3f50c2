"""Planner statistics for the ledger entries table, and load duration predictions from historical loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shardshift.operators import statistics
from shardshift.operators.durations import DurationModel, get_successful_loads
from shardshift.sources.fleet import Fleet, read_table, table_path
from shardshift.sources.warehouse import Schema
from shardshift.workspace import new_folder

_ENTRIES_TABLE = "ledger_entries"
_PROFILED_COLUMNS = "entry_id account_id posted_at kind quantity unit_price currency external_ref reverses_id memo".split()


def analyze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column statistics (counts, min/max, widths), save them with the table and return them."""
    entries_table = Schema.scratch(spark, "statistics")[_ENTRIES_TABLE].attach(
        table_path(data_dir, _ENTRIES_TABLE)
    )
    return statistics.save_profile(
        entries_table, _PROFILED_COLUMNS, new_folder(spark, "profile")
    )


def analyze_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in a single scan."""
    return statistics.estimate_distinct_counts(
        read_table(spark, data_dir, _ENTRIES_TABLE), [*_PROFILED_COLUMNS, "fx_rate"]
    )


def analyze_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equi-height histogram bounds for each numeric column."""
    return statistics.compute_histograms(
        read_table(spark, data_dir, _ENTRIES_TABLE),
        ["quantity", "unit_price", "fx_rate"],
    )


def analyze_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that occur in at least 1% of rows."""
    columns = ["account_id", "kind", "quantity", "currency", "external_ref", "memo"]
    return statistics.find_most_common_values(
        read_table(spark, data_dir, _ENTRIES_TABLE), columns
    )


def sharding_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data skew of each candidate hash key for the ledger entries."""
    candidate_keys = [["account_id"], ["account_id", "entry_id"], ["external_ref"]]
    return statistics.measure_key_skew(
        read_table(spark, data_dir, _ENTRIES_TABLE), candidate_keys
    )


def copy_duration_model(
    spark: SparkSession, data_dir: str, held_out_from: str = "2025-05-01"
) -> DataFrame:
    """Train on loads started before ``held_out_from``; return actual and predicted durations for the holdout set."""
    fleet = Fleet.read(spark, data_dir)
    loads_df = get_successful_loads(fleet.tasks)
    is_held_out = col("started_at") >= lit(held_out_from).cast("timestamp_ntz")
    model = DurationModel.fit(loads_df.filter(~is_held_out), fleet.attributes)
    predictions_df = model.predict(loads_df.filter(is_held_out), fleet.attributes)
    return predictions_df.select("task_id", "actual_seconds", "predicted_seconds")
