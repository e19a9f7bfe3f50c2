"""Risks that preflight checks do not detect: conflicting runs, long downtime, and objects that would be lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardshift.operators.durations import DurationModel, get_successful_loads
from shardshift.plans import risks
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.plans.requests import materialize_planned_tables
from shardshift.sources.fleet import Fleet


def run_conflict_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the executing runs that must run sequentially because they share tables or views."""
    return risks.build_conflict_queues(FleetPlan(Fleet.read(spark, data_dir)))


def downtime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the write downtime for each accepted run's loads, based on all past successful loads."""
    fleet = Fleet.read(spark, data_dir)
    model = DurationModel.fit(get_successful_loads(fleet.tasks), fleet.attributes)
    return risks.forecast_load_durations(FleetPlan(fleet), model, fleet.attributes)


def index_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the indexes that a migration would silently lose because of a collision on their new name."""
    return risks.find_index_name_collisions(Fleet.read(spark, data_dir))


def uncaptured_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes, constraints, triggers and policies that would be dropped with a backup and never recreated."""
    return risks.find_uncaptured_objects(FleetPlan(Fleet.read(spark, data_dir)))


def export_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables and views that a run requires but that are not defined in any of its exports."""
    fleet = Fleet.read(spark, data_dir)
    return risks.find_export_gaps(fleet, materialize_planned_tables(fleet))
