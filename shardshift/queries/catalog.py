"""Queries for names, states, columns, statements and nodes, derived directly from the catalog and run list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardshift.plans import inventory, nodes, requests, statements
from shardshift.plans.requests import get_planned_tables, resolve_requests
from shardshift.sources.fleet import Fleet


def parse_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's table arguments into a numbered, deduplicated list of schema and table names."""
    return requests.parse_requested_names(Fleet.read(spark, data_dir).runs).drop(
        "db_id"
    )


def classify_requested_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested table's action (migrate, resume or skip), or the reason it blocks its run."""
    return resolve_requests(Fleet.read(spark, data_dir)).select(
        "run_id",
        "schema_name",
        "rel_name",
        "rel_oid",
        "action",
        "source_oid",
        "source_name",
    )


def table_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migration state of each requested table."""
    return requests.get_table_states(resolve_requests(Fleet.read(spark, data_dir)))


def batch_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run can start or resume, based on the states of its tables."""
    return requests.get_batch_states(table_states(spark, data_dir))


def verify_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested table has dedicated storage and all its rows, so its backup can be dropped."""
    return requests.verify_layouts(resolve_requests(Fleet.read(spark, data_dir)))


def backup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's backup name and whether that name is available."""
    return inventory.get_backup_names(Fleet.read(spark, data_dir))


def identifier_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each table and view name as a SQL identifier, an export pattern and a file stem."""
    return inventory.get_identifier_forms(Fleet.read(spark, data_dir))


def migration_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tables and rows left to migrate in each database."""
    return inventory.summarize_migration_backlog(Fleet.read(spark, data_dir))


def leftover_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify the backups left by interrupted runs across the fleet."""
    return inventory.find_leftover_backups(Fleet.read(spark, data_dir))


def copyable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns to include when copying each table."""
    fleet = Fleet.read(spark, data_dir)
    return statements.get_copyable_columns(fleet.tables, fleet.attributes)


def hash_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns used to hash-partition each table's rows into copy buckets."""
    fleet = Fleet.read(spark, data_dir)
    return statements.get_hash_key_columns(
        fleet.tables, fleet.constraints, fleet.attributes
    )


def copy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair of COPY statements for each bucket of each large planned table."""
    fleet = Fleet.read(spark, data_dir)
    return statements.build_copy_statements(
        fleet, get_planned_tables(resolve_requests(fleet))
    )


def rollback_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statements that roll back each partially migrated table."""
    fleet = Fleet.read(spark, data_dir)
    return statements.build_rollback_statements(fleet, resolve_requests(fleet))


def node_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the database nodes available to each run's workers."""
    return nodes.build_node_inventory(Fleet.read(spark, data_dir).runs)


def bucket_node_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a read node and a write node to each bucket of each run."""
    return nodes.assign_buckets_to_nodes(Fleet.read(spark, data_dir).runs).drop(
        "copy_threads"
    )


def node_copy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows each node will read and write across all planned parallel copies."""
    fleet = Fleet.read(spark, data_dir)
    return nodes.estimate_node_copy_load(
        fleet.runs, get_planned_tables(resolve_requests(fleet))
    )
