"""Compare approximate statistics with exact values and evaluate the duration model on held-out tasks."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from shardshift.operators import statistics as operators
from shardshift.operators.durations import DurationModel, get_successful_loads
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.plans.risks import forecast_load_durations
from shardshift.queries import statistics
from shardshift.queries.sql import expand_subqueries
from shardshift.sources.fleet import Fleet
from tests.support import (
    assert_matches_sql,
    assert_rows,
    duck,
    create_df,
    get_physical_plan,
    read_records,
    collect_rows,
)

LOAD_DURATIONS_SQL = """
    SELECT task_id, date_diff('microsecond', started_at, ended_at) / 1e6 AS actual_seconds FROM run_tasks
    WHERE kind IN ('copy', 'insert') AND coalesce(error_code, error_text) IS NULL AND ended_at > started_at"""


def read_non_null_values(data_dir: str, column: str) -> list:
    return [
        row[column]
        for row in read_records(data_dir, "ledger_entries")
        if row[column] is not None
    ]


def test_distinct_estimates_are_within_tolerance(spark, data_dir):
    estimates = collect_rows(statistics.analyze_distinct_estimates(spark, data_dir))
    assert len(estimates) == 11
    for column, non_null_count, estimate in estimates:
        values = read_non_null_values(data_dir, column)
        assert estimate <= non_null_count == len(values)
        assert estimate == pytest.approx(len(set(map(repr, values))), rel=0.02)


def test_distinct_estimates_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(0, 3_000_000, 1, 8).selectExpr("id", "string(id % 500000) AS text")
    estimates = [
        row[2]
        for row in collect_rows(operators.estimate_distinct_counts(df, ["id", "text"]))
    ]
    assert estimates == pytest.approx([3_000_000, 500_000], rel=0.02)


def test_histogram_bounds_are_observed_values_within_rank_tolerance(spark, data_dir):
    histogram_rows = sorted(collect_rows(statistics.analyze_histogram(spark, data_dir)))
    for column in ("quantity", "unit_price", "fx_rate"):
        values = sorted(
            float(value)
            for value in read_non_null_values(data_dir, column)
            if not math.isnan(value)
        )
        bound_indices, bounds, counts = zip(
            *(row[1:] for row in histogram_rows if row[0] == column)
        )
        assert (bound_indices, set(counts)) == (tuple(range(101)), {len(values)})
        assert (bounds[0], bounds[-1], list(bounds)) == (
            values[0],
            values[-1],
            sorted(bounds),
        )
        for k, bound in enumerate(bounds):
            lower_rank = bisect_left(values, bound)
            upper_rank = bisect_right(values, bound)
            tolerance = 0.002 * len(values) + 1
            assert (
                lower_rank < upper_rank
                and lower_rank - tolerance
                <= k / 100 * len(values)
                <= upper_rank + tolerance
            )


def test_sketches_from_many_partitions_are_merged_in_two_stages(spark, monkeypatch):
    monkeypatch.setattr(operators, "_MERGE_GROUPS", 3)
    df = spark.range(0, 200_000, 1, 40)
    assert operators._aggregate_by_merge_group(df, ["id"], "min({0})").count() == 3
    estimates_df = operators.estimate_distinct_counts(df, ["id"])
    bounds_df = operators.compute_histograms(df, ["id"])
    assert all(
        "hashpartitioning(merge_group" in get_physical_plan(result_df)
        for result_df in (estimates_df, bounds_df)
    )
    assert collect_rows(estimates_df) == [
        ("id", 200_000, pytest.approx(200_000, rel=0.02))
    ]
    assert [row[2] for row in sorted(collect_rows(bounds_df))] == pytest.approx(
        range(0, 200_001, 2_000), abs=400
    )


@pytest.mark.parametrize("size", [0, 2])
def test_statistics_handle_empty_and_all_null_columns(spark, size):
    df = create_df(spark, "n int, text string", [(None, None)] * size)
    assert_rows(
        operators.column_profile(df, ["n"]), [("n", size, size, 0, None, None, None)]
    )
    assert_rows(operators.estimate_distinct_counts(df, ["text"]), [("text", 0, 0)])
    assert_rows(operators.compute_histograms(df, ["n"]), [])
    assert_rows(operators.find_most_common_values(df, ["n", "text"]), [])


def test_finds_value_at_frequency_threshold_regardless_of_partitioning(spark):
    ids_df = spark.range(0, 100_000, 1, 16)
    df = ids_df.selectExpr(
        "IF(id % 100 = 0, -1, id) AS even", "IF(id < 1000, -1, id) AS early"
    )
    assert_rows(
        operators.find_most_common_values(df, ["even", "early"]),
        [("even", "-1", 0.01), ("early", "-1", 0.01)],
    )


def test_predicts_positive_duration_for_every_load_after_cutoff(spark, data_dir):
    cutoff = "2025-03-09 02:30:00"
    predictions_df = statistics.copy_duration_model(spark, data_dir, cutoff)
    assert_matches_sql(
        predictions_df.drop("predicted_seconds"),
        data_dir,
        f"{LOAD_DURATIONS_SQL} AND started_at >= '{cutoff}'",
    )
    assert all(0 < row[2] < math.inf for row in collect_rows(predictions_df))


def test_model_outperforms_median_baseline_on_held_out_tasks(spark, sample_dir):
    training_loads = duck(sample_dir).sql(
        f"{LOAD_DURATIONS_SQL} AND started_at < '2025-05-01'"
    )
    [(median,)] = training_loads.aggregate("median(actual_seconds)").fetchall()
    rows = collect_rows(statistics.copy_duration_model(spark, sample_dir))
    mean_abs_log_error = fmean(
        abs(math.log(predicted / actual)) for _, actual, predicted in rows
    )
    assert mean_abs_log_error < 0.25 * fmean(
        abs(math.log(median / actual)) for _, actual, _ in rows
    )


def test_model_ignores_row_order_and_defaults_to_one_second_without_training_data(
    spark, sample_dir
):
    fleet = Fleet.read(spark, sample_dir)
    loads_df = get_successful_loads(fleet.tasks)
    training_dfs = loads_df, loads_df.repartition(7), loads_df.limit(0)
    model, shuffled_model, untrained_model = (
        DurationModel.fit(df, fleet.attributes) for df in training_dfs
    )
    assert (model.curves, model.typical) == (
        shuffled_model.curves,
        shuffled_model.typical,
    )
    assert collect_rows(
        untrained_model.predict(loads_df, fleet.attributes)
        .select("predicted_seconds")
        .distinct()
    ) == [(1.0,)]


def test_forecast_aggregates_table_predictions_per_run(spark, awkward_dir):
    fleet = Fleet.read(spark, awkward_dir)
    # This model predicts n + 1 seconds for an n-byte load and assumes 40 bytes per row when the columns are unknown.
    empty_widths_df = create_df(spark, "type_name string, type_width long", [])
    model = DurationModel(
        empty_widths_df,
        row_cost=8,
        curves={None: [(0.0, 0.0)]},
        typical={None: math.log(5)},
    )
    expected_sql = """
        SELECT run_id, count(*) AS tables, count(*) - count(row_count) AS unsized_tables,
               coalesce(sum(row_count), 0) AS rows_to_move, sum(seconds) AS load_seconds,
               max(seconds) AS longest_load_seconds
        FROM (SELECT *, CASE copy_method WHEN 'skip' THEN 0 WHEN 'insert' THEN 1 + 40 * row_count
                                         WHEN 'copy' THEN 1 + 40 * row_count / copy_threads ELSE 5 END AS seconds
              FROM {{migration_plan}} JOIN migration_runs USING (run_id))
        GROUP BY run_id"""
    forecast_df = forecast_load_durations(
        FleetPlan(fleet), model, fleet.attributes.limit(0)
    )
    assert_matches_sql(forecast_df, awkward_dir, expand_subqueries(expected_sql))
