"""Dry-run queries for preflight checks, execution order and migration manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shardshift.functions.text import remove_whitespace
from shardshift.migration import ForeignKey, TableDefinition, migrate
from shardshift.plans import manifests, schedule, work_folders
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.plans.requests import materialize_planned_tables
from shardshift.session import run_concurrently, union_all
from shardshift.sources.fleet import Fleet, table_path
from shardshift.sources.warehouse import Schema
from shardshift.workspace import persistent_folder, new_folder


def _define_table_with_foreign_keys(**parents: tuple[str, str]) -> TableDefinition:
    keys = {
        name: ForeignKey([column], name, [key], enforced=False)
        for name, (column, key) in parents.items()
    }
    return TableDefinition(foreign_keys=keys)


# Sales warehouse tables. Their foreign keys determine the load order but have never been enforced.
WAREHOUSE_TABLES = {
    "region": _define_table_with_foreign_keys(),
    "nation": _define_table_with_foreign_keys(region=("n_regionkey", "r_regionkey")),
    "customer": _define_table_with_foreign_keys(nation=("c_nationkey", "n_nationkey")),
    "supplier": _define_table_with_foreign_keys(nation=("s_nationkey", "n_nationkey")),
    "part": _define_table_with_foreign_keys(),
    "orders": _define_table_with_foreign_keys(customer=("o_custkey", "c_custkey")),
    "lineitem": _define_table_with_foreign_keys(
        orders=("l_orderkey", "o_orderkey"),
        part=("l_partkey", "p_partkey"),
        supplier=("l_suppkey", "s_suppkey"),
    ),
}


def warehouse_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the sales warehouse migration: load order, row count, copy method and backup name per table."""
    schema = Schema.scratch(spark, "warehouse")
    run_concurrently(
        spark,
        lambda name: schema[name].attach(table_path(data_dir, name)),
        WAREHOUSE_TABLES,
    )
    dry_run = migrate(
        spark,
        list(WAREHOUSE_TABLES),
        new_folder(spark, "work"),
        WAREHOUSE_TABLES,
        schema=schema.name,
    )
    return dry_run.plan.summary(spark)


def migration_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's preflight result: ``ok``, or the first check that fails."""
    return FleetPlan(Fleet.read(spark, data_dir)).runs.selectExpr(
        "run_id",
        "verdict",
        "int(verdict != 'ok') AS exit_code",
        "requested_tables",
        "planned_tables",
    )


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each accepted run's tables in load order, with source, copy method and statistics decision."""
    return (
        FleetPlan(Fleet.read(spark, data_dir))
        .save(new_folder(spark, "plan"))
        .drop("has_backup")
    )


def migration_plan_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views that each accepted run drops and recreates, including those recorded only in its manifest."""
    plan = FleetPlan(Fleet.read(spark, data_dir))
    plan.warn_of_lost_views()
    return plan.views.select(
        "run_id",
        "create_order",
        "drop_order",
        "schema_name",
        "view_name",
        "origin",
        "depends_on",
    )


def manifest_write(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write or overwrite each accepted run's ``ROOT/RUN_ID/manifest.json``, then read back and summarize them.

    The default root is in the shared folder and is the same for every job over ``data_dir``.
    """
    plan = FleetPlan(Fleet.read(spark, data_dir))
    root = root or persistent_folder(spark, "work", data_dir)
    work_folders.write_plans(plan, plan.accepted_runs, root)
    return manifests.summarize_manifests(
        manifests.read_manifests(plan.accepted_runs, root)
    )


def prepare_work_folders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each accepted run's manifest and scripts to its work folder, then read back and return the scripts.

    If tables are missing from a run's export, no folder is written and each yields a row of kind ``missing``.
    The default root is the same as for ``manifest_write``.
    """
    folders = work_folders.WorkFolders(FleetPlan(Fleet.read(spark, data_dir)))
    root = root or persistent_folder(spark, "work", data_dir)
    scripts = work_folders.read_scripts(folders.write(root), root)
    result_df = union_all([scripts, folders.missing.withColumn("kind", lit("missing"))])
    return result_df.withColumn("script_compact", remove_whitespace(col("script")))


def manifest_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views in each run's previous manifest. Invalid manifests and missing files are only logged."""
    fleet = Fleet.read(spark, data_dir)
    previous_manifests = manifests.PreviousManifests(fleet.runs, fleet.files)
    previous_manifests.warn_of_problems()
    return previous_manifests.views()


def execution_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each accepted run's steps in execution order."""
    return schedule.build_execution_steps(FleetPlan(Fleet.read(spark, data_dir)))


def dump_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's tables, backups and views into batches for DDL export."""
    fleet = Fleet.read(spark, data_dir)
    return schedule.build_export_batches(fleet, materialize_planned_tables(fleet))
