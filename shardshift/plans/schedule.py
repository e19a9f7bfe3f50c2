"""Build the export batches and execution steps for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from shardshift.functions.names import dump_pattern
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.plans.foreign_keys import LoadOrder
from shardshift.plans.requests import get_run_sources
from shardshift.plans.views import DependentViews
from shardshift.sources.fleet import Fleet
from shardshift.workspace import materialize

_TABLE_ACTIONS_EXPR = """
    concat(IF(resuming, array('truncate'), array('rename', 'create_shell')),
           IF(copy_method IN ('insert', 'copy'), array(copy_method), array()),
           array('post_create', 'verify', 'drop_backup'),
           IF(will_analyze, array('analyze'), array()))"""


def build_export_batches(fleet: Fleet, planned_tables: DataFrame) -> DataFrame:
    """Split each run's tables, backups and views into export batches, preserving their order."""
    tables = planned_tables.join(
        LoadOrder(fleet, planned_tables).tables(), ["run_id", "rel_oid"]
    ).selectExpr(
        "run_id",
        "IF(resuming, 'backup', 'table') AS kind",
        "schema_name",
        "source_name AS name",
        "load_order",
    )
    # A run's tables all come from its argument list, so they fit in one window partition.
    position = row_number().over(
        Window.partitionBy("run_id", "kind").orderBy("load_order")
    )
    tables = tables.withColumn("position", position).drop("load_order")
    views = (
        DependentViews(fleet, get_run_sources(planned_tables))
        .create_order()
        .selectExpr(
            "run_id",
            "'view' AS kind",
            "schema_name",
            "view_name AS name",
            "create_order AS position",
        )
    )
    batch_sizes = fleet.runs.filter("batch_size >= 1").selectExpr(
        "run_id", "IF(capture_mode = 'per-object', 1, batch_size) AS size"
    )
    batch_entry = struct(
        "position", dump_pattern(col("schema_name"), col("name")).alias("pattern")
    )
    return (
        tables.unionByName(views)
        .join(batch_sizes, "run_id")
        .groupBy("run_id", "kind", expr("int((position - 1) div size + 1) AS batch_no"))
        .agg(sort_array(collect_list(batch_entry))["pattern"].alias("patterns"))
    )


def build_execution_steps(plan: FleetPlan) -> DataFrame:
    """Return the steps of each accepted run, numbered from 1. Dry runs are excluded.

    A run drops its views (unless resuming), migrates its tables sequentially, and recreates the views. If
    its tables are in mixed states or a backup name is already in use, its only step is ``refuse``. View
    steps are numbered with offsets because a run may have too many views for one window partition.
    """
    run_window = Window.partitionBy("run_id")
    tables = materialize(
        plan.tables.join(plan.accepted_runs.filter("do_execute"), "run_id", "semi")
        .withColumn("actions", expr(_TABLE_ACTIONS_EXPR))
        .withColumn(
            "last_step", F.sum(size("actions")).over(run_window.orderBy("load_order"))
        ),
        "steps",
    )
    runs = (
        tables.groupBy("run_id")
        .agg(
            expr("every(resuming) AS resumes"),
            expr("any(has_backup) AND NOT every(resuming) AS refused"),
            expr("max(last_step) AS table_steps"),
        )
        .join(plan.views.groupBy("run_id").count(), "run_id", "left")
        .withColumn("drop_steps", expr("IF(resumes, 0, coalesce(count, 0))"))
    )
    runs = materialize(runs, "runs")
    executable_runs = runs.filter("NOT refused")

    table_steps = (
        tables.join(executable_runs, "run_id")
        .select("*", posexplode("actions"))
        .selectExpr(
            "run_id",
            "drop_steps + last_step - size(actions) + pos + 1",
            "col",
            "schema_name",
            "rel_name",
        )
    )
    view_actions_expr = """
        stack(2, IF(resumes, NULL, bigint(drop_order)), 'drop_view',
                 drop_steps + table_steps + create_order, 'create_view') AS (step_no, action)"""
    view_steps = (
        plan.views.join(executable_runs, "run_id")
        .selectExpr(
            "run_id", view_actions_expr, "schema_name", "view_name AS object_name"
        )
        .filter("step_no IS NOT NULL")
    )
    refusal_steps = runs.filter("refused").selectExpr(
        "run_id", "1", "'refuse'", "NULL", "NULL"
    )
    return (
        view_steps.union(table_steps)
        .union(refusal_steps)
        .withColumn("step_no", col("step_no").cast("int"))
    )
