"""Migrate Spark catalog tables to a hash-partitioned layout: plan, execute, resume and roll back."""

from shardshift.migration.definitions import ForeignKey, TableDefinition
from shardshift.migration.plan import Options, Plan, PlannedTable, PlannedView
from shardshift.migration.planner import plan_migration
from shardshift.migration.runner import Migration, Step, migrate
from shardshift.migration.states import State, TableMove

__all__ = [
    "ForeignKey",
    "Migration",
    "Options",
    "Plan",
    "PlannedTable",
    "PlannedView",
    "State",
    "Step",
    "TableDefinition",
    "TableMove",
    "migrate",
    "plan_migration",
]
