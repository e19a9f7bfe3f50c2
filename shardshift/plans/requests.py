"""Parse each run's requested tables and resolve them against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from shardshift.functions.names import backup_name, display_name, table_list
from shardshift.sources.fleet import Fleet
from shardshift.workspace import materialize

# A request that resolves to one of these actions aborts its run.
ERROR_ACTIONS = ("missing", "not_table", "unknown_layout")

_ACTION_EXPR = """
    CASE WHEN rel_oid IS NULL THEN 'missing'
         WHEN relkind != 'r' THEN 'not_table'
         WHEN is_colocated IS NULL THEN 'unknown_layout'
         WHEN is_colocated THEN 'migrate'
         WHEN backup_oid IS NOT NULL THEN 'resume'
         ELSE 'skip' END"""

_TABLE_STATE_EXPR = """
    CASE WHEN backup_oid IS NOT NULL THEN IF(is_table, 'phase1_done', 'corrupt')
         WHEN NOT is_table THEN 'missing'
         WHEN is_colocated THEN 'ready'
         ELSE 'complete' END"""

_BATCH_STATE_EXPR = """
    CASE WHEN ready_tables + half_done_tables + complete_tables < tables THEN 'error'
         WHEN ready_tables = tables THEN 'ready'
         WHEN complete_tables = tables THEN 'complete'
         WHEN ready_tables > 0 THEN 'inconsistent'
         ELSE 'phase1_done' END"""

_LAYOUT_CHECK_EXPR = "CASE WHEN NOT is_table THEN 'not_found' WHEN NOT is_colocated THEN 'ok' ELSE 'still_colocated' END"

_COUNT_CHECK_EXPR = """
    CASE WHEN backup_oid IS NULL THEN 'no_backup'
         WHEN target_rows = backup_rows THEN 'match'
         WHEN target_rows != backup_rows THEN 'mismatch'
         ELSE 'unknown' END"""


def parse_requested_names(runs: DataFrame) -> DataFrame:
    """Return ``(run_id, db_id, list_no, schema_name, rel_name)`` for each run's distinct names, numbered from 1."""
    exploded_names = runs.select(
        "run_id", "db_id", posexplode(table_list(col("table_args")))
    )
    return exploded_names.selectExpr("run_id", "db_id", "pos + 1 AS list_no", "col.*")


def resolve_requests(fleet: Fleet) -> DataFrame:
    """Look up each requested table and its backup in the catalog and determine the action to take.

    ``action`` is ``migrate``, ``resume``, ``skip`` or one of ``ERROR_ACTIONS``. The ``source_`` columns
    identify the table to copy from: the table itself for ``migrate``, or its backup for ``resume``.
    """
    relations = fleet.relations.select(
        "db_id",
        "schema_name",
        "rel_name",
        "rel_oid",
        "relkind",
        "is_colocated",
        "live_rows",
    )
    backups = fleet.tables.selectExpr(
        "db_id",
        "schema_name",
        "rel_name AS backup_name",
        "rel_oid AS backup_oid",
        "live_rows AS backup_rows",
    )
    source_columns = {
        "source_oid": ("rel_oid", "backup_oid"),
        "source_name": ("rel_name", "backup_name"),
        "source_rows": ("live_rows", "backup_rows"),
    }
    return (
        parse_requested_names(fleet.runs)
        .withColumn("backup_name", backup_name(col("rel_name")))
        .join(relations, ["db_id", "schema_name", "rel_name"], "left")
        .join(backups, ["db_id", "schema_name", "backup_name"], "left")
        .selectExpr("*", "relkind <=> 'r' AS is_table", f"{_ACTION_EXPR} AS action")
        .selectExpr(
            "*",
            *(
                f"CASE action WHEN 'migrate' THEN {table_col} WHEN 'resume' THEN {backup_col} END AS {output_col}"
                for output_col, (table_col, backup_col) in source_columns.items()
            ),
        )
    )


def get_planned_tables(requests: DataFrame) -> DataFrame:
    """Return the resolved requests that have a source table to copy from."""
    return requests.filter("source_oid IS NOT NULL").selectExpr(
        "run_id",
        "rel_oid",
        "schema_name",
        "rel_name",
        "backup_name",
        "backup_oid",
        "source_oid",
        "source_name",
        "source_rows",
        "action = 'resume' AS resuming",
    )


def materialize_planned_tables(fleet: Fleet) -> DataFrame:
    """Materialize the fleet's planned tables so that a job can reuse them without recomputation."""
    return materialize(get_planned_tables(resolve_requests(fleet)), "planned")


def get_run_sources(planned_tables: DataFrame) -> DataFrame:
    """Return distinct ``(run_id, source_oid)`` pairs.

    Deduplication is needed because a backup appears twice if both it and its table were requested.
    """
    return planned_tables.select("run_id", "source_oid").distinct()


def get_table_states(requests: DataFrame) -> DataFrame:
    """Derive each requested table's migration state from its layout and whether it and its backup exist."""
    return requests.selectExpr(
        "run_id",
        "schema_name",
        "rel_name",
        "backup_name",
        f"{_TABLE_STATE_EXPR} AS state",
    )


def get_batch_states(table_states: DataFrame) -> DataFrame:
    """Aggregate table states per run. If a run cannot start or resume, ``details`` lists each table's state."""
    state_counts = table_states.groupBy("run_id").agg(
        expr("count(*) AS tables"),
        expr("count_if(state = 'ready') AS ready_tables"),
        expr("count_if(state = 'phase1_done') AS half_done_tables"),
        expr("count_if(state = 'complete') AS complete_tables"),
        # The collected list is bounded by the size of the run's argument list.
        expr(
            "sort_array(collect_list(struct(schema_name, rel_name, state))) AS members"
        ),
    )
    detail_lines = transform(
        "members",
        lambda table: concat(
            display_name(table.schema_name, table.rel_name), lit(": "), table.state
        ),
    )
    details = when(
        col("batch_state").isin("error", "inconsistent"), detail_lines
    ).otherwise(array())
    return state_counts.withColumn("batch_state", expr(_BATCH_STATE_EXPR)).select(
        "run_id",
        "batch_state",
        "ready_tables",
        "half_done_tables",
        "complete_tables",
        details.alias("details"),
    )


def verify_layouts(requests: DataFrame) -> DataFrame:
    """Check whether each backup is safe to drop: its table must be non-colocated and have the same row count."""
    return (
        requests.withColumn("target_rows", expr("IF(is_table, live_rows, NULL)"))
        .selectExpr(
            "run_id",
            "schema_name",
            "rel_name",
            f"{_LAYOUT_CHECK_EXPR} AS layout_check",
            "target_rows",
            "backup_rows",
            f"{_COUNT_CHECK_EXPR} AS count_check",
        )
        .withColumn(
            "may_drop_backup", expr("layout_check = 'ok' AND count_check = 'match'")
        )
    )
