"""View and foreign key dependencies of the tables being migrated. All runs are included, even rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardshift.plans import foreign_keys, views
from shardshift.plans.requests import (
    get_planned_tables,
    resolve_requests,
    get_run_sources,
    materialize_planned_tables,
)
from shardshift.plans.views import DependentViews
from shardshift.sources.fleet import Fleet


def _read_fleet_and_sources(
    spark: SparkSession, data_dir: str
) -> tuple[Fleet, DataFrame]:
    fleet = Fleet.read(spark, data_dir)
    return fleet, get_run_sources(get_planned_tables(resolve_requests(fleet)))


def direct_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the views that depend directly on each table in the fleet."""
    return views.find_direct_dependents(Fleet.read(spark, data_dir))


def dependent_view_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all views that depend on a run's tables, directly or transitively."""
    return DependentViews(*_read_fleet_and_sources(spark, data_dir)).closure()


def view_create_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order in which each run recreates and drops its views."""
    return (
        DependentViews(*_read_fleet_and_sources(spark, data_dir))
        .create_order()
        .drop("schema_name", "view_name")
    )


def view_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's views that cannot be topologically sorted because of a dependency cycle."""
    return DependentViews(*_read_fleet_and_sources(spark, data_dir)).cycles()


def view_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dependency level of every view in the fleet. Views on one level can be recreated in parallel."""
    return views.compute_view_levels(Fleet.read(spark, data_dir))


def table_view_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that would be dropped to migrate each colocated table."""
    return views.compute_table_view_impact(Fleet.read(spark, data_dir))


def blocking_matviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the materialized views that block a run because they read its tables."""
    return views.find_blocking_matviews(*_read_fleet_and_sources(spark, data_dir))


def indirect_matviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the materialized views that read a run's dependent views. Preflight checks do not detect these."""
    fleet = Fleet.read(spark, data_dir)
    return DependentViews(
        fleet, get_run_sources(materialize_planned_tables(fleet))
    ).matviews_above()


def inbound_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foreign keys from other tables that block a run."""
    fleet = Fleet.read(spark, data_dir)
    return foreign_keys.find_inbound_foreign_keys(
        fleet, get_run_sources(materialize_planned_tables(fleet))
    )


def fk_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load order of each run's tables, with parent tables first."""
    fleet = Fleet.read(spark, data_dir)
    return (
        foreign_keys.LoadOrder(fleet, materialize_planned_tables(fleet))
        .tables()
        .drop("table_total")
    )


def fk_required_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that a run must add to have no inbound foreign keys from outside the run."""
    fleet = Fleet.read(spark, data_dir)
    return foreign_keys.find_required_tables(
        fleet, get_run_sources(materialize_planned_tables(fleet))
    )


def fk_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fleet's colocated tables into groups that can be migrated independently."""
    return foreign_keys.find_migration_groups(Fleet.read(spark, data_dir))
