"""Report risks that preflight checks do not cover, for operators to review before stopping writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    transform,
    when,
)

from shardshift.functions import objects
from shardshift.functions.ddl import NEW_OBJECT_SUFFIX
from shardshift.operators.durations import DurationModel
from shardshift.operators.graph import Graph
from shardshift.operators.numbering import add_row_numbers
from shardshift.plans import capture
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.plans.requests import get_run_sources
from shardshift.plans.views import DependentViews
from shardshift.plans.work_folders import WorkFolders
from shardshift.session import union_all
from shardshift.sources.fleet import Fleet
from shardshift.workspace import materialize, ensure_min_partitions


def build_conflict_queues(plan: FleetPlan) -> DataFrame:
    """Group runs that share a table or view, directly or transitively, into queues ordered by start time.

    Each run is planned in isolation, so runs in the same queue must execute sequentially. Different queues
    can run in parallel. A queue's ID is its lowest ``run_id``. Dry runs and rejected runs modify nothing
    and are excluded.
    """
    planned_tables, dependent_views = plan.touched_by(
        plan.accepted_runs.filter("do_execute")
    )
    tables = planned_tables.selectExpr(
        "run_id AS node", "explode(array(rel_oid, source_oid)) AS rel_oid"
    )
    run_relations = tables.union(dependent_views.closure().select("run_id", "view_oid"))
    # Linking each run to the lowest run ID per relation connects them all without generating every pair.
    run_id_bounds = run_relations.groupBy("rel_oid").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    edges = run_relations.join(
        materialize(run_id_bounds.filter("parent != last"), "shared"), "rel_oid"
    )

    runs = plan.fleet.runs.join(planned_tables, "run_id", "semi").selectExpr(
        "run_id AS node", "db_id", "started_at"
    )
    run_components = (
        Graph.build(runs, edges, near=["db_id"]).components().join(runs, "node")
    )
    return add_row_numbers(
        run_components, ["component"], ["started_at", "node"]
    ).selectExpr(
        "node AS run_id",
        "component AS queue_id",
        "position AS turn",
        "total AS queue_runs",
    )


def forecast_load_durations(
    plan: FleetPlan, model: DurationModel, attributes: DataFrame
) -> DataFrame:
    """Predict each accepted run's load duration. Tables load sequentially, and their buckets in parallel."""
    loads = plan.tables.join(
        plan.runs.select("run_id", "copy_threads"), "run_id"
    ).selectExpr(
        "run_id",
        "source_oid AS rel_oid",
        "copy_method AS kind",
        "row_count AS total_rows",
        "IF(copy_method = 'copy', copy_threads, 1) AS num_buckets",
    )
    return (
        model.predict(loads, attributes)
        .withColumn("seconds", expr("IF(kind <=> 'skip', 0, predicted_seconds)"))
        .groupBy("run_id")
        .agg(
            expr("count(*) AS tables"),
            expr("count_if(total_rows IS NULL) AS unsized_tables"),
            expr("coalesce(sum(total_rows), 0) AS rows_to_move"),
            expr("sum(seconds) AS load_seconds"),
            expr("max(seconds) AS longest_load_seconds"),
        )
    )


def find_index_name_collisions(fleet: Fleet) -> DataFrame:
    """Find exported indexes and key constraints whose new name is already in use in their schema.

    Their creation is skipped as "already exists", so they are silently lost when the backup is dropped.
    Names are compared as stored in the catalog. ``reason`` is ``already_suffixed``, ``too_long`` (the
    database would truncate the suffix) or ``taken`` (by another index in the run or any catalog relation).
    """
    raw_name = col("spelling")
    is_suffixed = raw_name.rlike(rf'{NEW_OBJECT_SUFFIX}"?\z')
    indexes = (
        capture.extract_table_statements(
            ensure_min_partitions(fleet.dumps.filter("kind != 'view'"))
        )
        .withColumn("spelling", explode(objects.extract_index_names(col("statement"))))
        .withColumns(
            {
                "index_name": objects.to_catalog_name(raw_name),
                "new_name": objects.to_catalog_name(
                    raw_name, when(is_suffixed, "").otherwise(NEW_OBJECT_SUFFIX)
                ),
                "is_suffixed": is_suffixed,
            }
        )
        .groupBy("run_id", "schema_name", "rel_name", "index_name", "new_name")
        .agg(expr("any(is_suffixed) AS is_suffixed"))
    )
    indexes = materialize(
        indexes.join(fleet.runs.select("run_id", "db_id"), "run_id", "left"), "indexes"
    )

    join_keys = ["run_id", "schema_name", "new_name"]
    relations = fleet.relations.selectExpr(
        "db_id", "schema_name", "rel_name AS new_name"
    )
    catalog_matches = indexes.join(relations, relations.columns, "semi").select(
        *join_keys
    )
    existing_names = catalog_matches.union(
        indexes.select("run_id", "schema_name", "index_name")
    )
    reason_expr = "IF(is_suffixed, 'already_suffixed', IF(new_name = index_name, 'too_long', 'taken')) AS reason"
    collisions = indexes.join(existing_names, join_keys, "semi")
    return collisions.selectExpr(
        "run_id", "schema_name", "rel_name", "index_name", "new_name", reason_expr
    )


def find_uncaptured_objects(plan: FleetPlan) -> DataFrame:
    """Find indexes, constraints, triggers and policies that are missing from their source table's captured DDL.

    These remain on the backup and are dropped with it. An unnamed primary key definition counts as captured.
    """
    folders = WorkFolders(plan)
    tables = folders.going_ahead(folders.tables)
    captured_objects = flatten(transform("statements", objects.defined_objects))
    captured_objects = tables.select(
        "run_id", "rel_oid", inline(captured_objects)
    ).withColumnRenamed("name", "object_name")
    has_primary_key = exists("statements", objects.declares_primary_key).alias(
        "has_key"
    )
    return (
        tables.select("run_id", "rel_oid", "source_oid", has_primary_key)
        .join(_get_table_objects(plan.fleet), "source_oid")
        .filter("(is_primary_key AND has_key) IS NOT TRUE")
        .join(captured_objects, captured_objects.columns, "anti")
        .select("run_id", "rel_oid", "kind", "object_oid", "object_name")
    )


def _get_table_objects(fleet: Fleet) -> DataFrame:
    """Return ``(source_oid, kind, object_oid, object_name, is_primary_key)`` for each object defined on a table."""
    auto_dependencies = fleet.depends.filter(
        "deptype = 'a' AND classid = 'pg_class' AND refclassid = 'pg_class'"
    )
    auto_dependencies = auto_dependencies.selectExpr(
        "objid AS object_oid", "refobjid AS source_oid"
    ).distinct()
    indexes = fleet.relations.filter("relkind = 'i'").selectExpr(
        "rel_oid AS object_oid", "rel_name AS object_name"
    )
    constraints = fleet.constraints.selectExpr(
        "conrelid AS source_oid",
        "con_oid AS object_oid",
        "conname AS object_name",
        "contype = 'p' AS is_primary_key",
    )
    return union_all(
        [
            auto_dependencies.join(indexes, "object_oid").withColumn(
                "kind", lit("index")
            ),
            constraints.withColumn("kind", lit("constraint")),
            fleet.table_objects.withColumnRenamed("rel_oid", "source_oid"),
        ]
    )


def find_export_gaps(fleet: Fleet, planned_tables: DataFrame) -> DataFrame:
    """Find source tables and dependent views whose definition is missing from all of their run's exports.

    Such a view could be dropped but not recreated. ``gap`` is ``not_requested`` if no export requested
    the object, otherwise ``not_in_script``. Runs with no exports yet are excluded.
    """
    views = DependentViews(fleet, get_run_sources(planned_tables)).closure()
    required_objects = (
        planned_tables.selectExpr(
            "run_id",
            "IF(resuming, 'backup', 'table') AS kind",
            "schema_name",
            "source_name AS name",
        ),
        views.selectExpr(
            "run_id", "'view' AS kind", "schema_name", "view_name AS name"
        ),
    )
    join_keys = ["run_id", "kind", "schema_name", "rel_name"]
    exported_objects = (
        capture.check_object_definitions(ensure_min_partitions(fleet.dumps))
        .groupBy(*join_keys)
        .agg(expr("any(is_defined) AS is_defined"))
    )
    return (
        union_all(required_objects)
        .toDF(*join_keys)
        .join(
            materialize(fleet.dumps.select("run_id").distinct(), "exporting"),
            "run_id",
            "semi",
        )
        .join(exported_objects, join_keys, "left")
        .filter("is_defined IS NOT TRUE")
        .selectExpr(
            *join_keys,
            "IF(is_defined IS NULL, 'not_requested', 'not_in_script') AS gap",
        )
    )
