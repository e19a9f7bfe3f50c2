"""Dry-run planning: validate a request, order and size its tables, and save the manifest for later execution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, col, inline, lit

from shardshift.errors import PlanValidationError
from shardshift.functions.names import backup_name, table_list
from shardshift.migration.definitions import TableDefinition
from shardshift.migration.plan import Options, Plan, PlannedTable
from shardshift.migration.recovery import RecoveryState
from shardshift.migration.states import State, TableMove, derive_batch_state
from shardshift.migration.views import capture_views, topological_sort
from shardshift.operators.compare import count_table_rows
from shardshift.sources.warehouse import Layout, Table

# Target tablet size used to choose the default tablet count, which is capped to stay within Spark's limit.
ROWS_PER_TABLET = 10_000_000
MIN_TABLETS, MAX_TABLETS = 4, 65_536

ALL_SCHEMAS = "*"


def plan_migration(
    spark: SparkSession,
    tables: Sequence[str],
    work_dir: str,
    definitions: Mapping[str, TableDefinition] | None = None,
    options: Options = Options(),
    schema: str | None = None,
) -> Plan:
    """Plan the migration of ``tables`` and write the manifest to ``work_dir``. No table or view is modified.

    :param tables: raw table arguments; each may list several names separated by commas or semicolons.
    :param definitions: keys and constraints by table name, including those of tables not being migrated.
    :param schema: the schema for unqualified names; defaults to the session's current schema.
    """
    schema = (schema or spark.catalog.currentDatabase()).lower()
    moves = _parse_requested_tables(spark, tables, schema)
    definitions = {
        (name if "." in name else f"{schema}.{name}").lower(): definition
        for name, definition in (definitions or {}).items()
    }
    load_order = _load_order(spark, moves, definitions)
    states = {name: moves[name].state() for name in load_order}
    derive_batch_state(states)

    saved_plan = Plan.load(spark, work_dir)
    interrupted_plan = _get_interrupted_plan(saved_plan, moves)
    previous_entries = {
        f"{table.schema}.{table.name}": table
        for table in (interrupted_plan.tables if interrupted_plan else ())
    }
    row_counts = count_table_rows(
        {name: moves[name].source(states[name]).read() for name in load_order}
    )
    planned_tables = [
        _plan_table(
            moves[name],
            states[name],
            row_counts[name],
            definitions.get(name),
            previous_entries.get(name),
            options,
        )
        for name in load_order
    ]

    schemas = sorted(
        {move.table.schema for move in moves.values()}
        | {name.lower() for name in options.view_schemas}
    )
    if ALL_SCHEMAS in schemas:
        schemas = [name for (name,) in spark.sql("SHOW SCHEMAS").collect()]
    recovery = RecoveryState(
        spark, work_dir, saved_plan, State.HALF_DONE in states.values()
    )
    views = capture_views(spark, load_order, schemas, work_dir, recovery.views)
    is_resuming = bool(interrupted_plan or recovery.views)
    plan = Plan(
        work_dir,
        options,
        planned_tables,
        views,
        in_progress=is_resuming,
        warnings=recovery.warnings,
    )
    plan.save(spark)
    return plan


def _parse_requested_tables(
    spark: SparkSession, table_args: Sequence[str], default_schema: str
) -> dict[str, TableMove]:
    """Return the distinct requested tables by name, lowercased because Spark's catalog is case-insensitive."""
    names = table_list(array(lit(",".join(table_args).lower())), default_schema)
    tables_df = (
        spark.range(1, numPartitions=1)
        .select(inline(names))
        .select("*", backup_name(col("rel_name")))
    )
    moves = [
        TableMove(Table(spark, schema, name), Table(spark, schema, backup))
        for schema, name, backup in tables_df.collect()
    ]
    if not moves:
        raise PlanValidationError("No table was named")
    return {str(move.table): move for move in moves}


def _load_order(
    spark: SparkSession,
    moves: Mapping[str, TableMove],
    definitions: Mapping[str, TableDefinition],
) -> list[str]:
    """Return the requested table names, parents first. Tables outside the migration must not reference them."""
    defined_tables = {name: Table(spark, *name.split(".", 1)) for name in definitions}
    if missing_tables := sorted(
        name
        for name in defined_tables.keys() - moves.keys()
        if not defined_tables[name].exists()
    ):
        raise PlanValidationError(
            f"There are definitions for {', '.join(missing_tables)}, but no such tables"
        )
    parents = {
        name: {
            str(foreign_key.parent_of(defined_tables[name]))
            for foreign_key in definition.foreign_keys.values()
        }
        for name, definition in definitions.items()
    }
    if excluded_children := sorted(
        name for name in parents.keys() - moves.keys() if parents[name] & moves.keys()
    ):
        raise PlanValidationError(
            f"Foreign keys of {', '.join(excluded_children)} point at the requested tables; move them together"
        )
    return topological_sort({name: parents.get(name, set()) for name in moves})


def _get_interrupted_plan(
    saved_plan: Plan | None, moves: Mapping[str, TableMove]
) -> Plan | None:
    """Return the saved plan if its run was interrupted. All its tables must be requested so no manifest entry is lost."""
    if saved_plan is None or not saved_plan.in_progress:
        return None
    if omitted_tables := sorted(
        {f"{table.schema}.{table.name}" for table in saved_plan.tables} - moves.keys()
    ):
        raise PlanValidationError(
            f"{saved_plan.work_dir} belongs to an unfinished run that also moves {', '.join(omitted_tables)}"
        )
    return saved_plan


def _plan_table(
    move: TableMove,
    state: State,
    row_count: int,
    definition: TableDefinition | None,
    previous_entry: PlannedTable | None,
    options: Options,
) -> PlannedTable:
    """Build one table's plan entry, carrying over metadata from the ``previous_entry`` of an interrupted run."""
    source = move.source(state)
    definition = definition or (
        previous_entry.definition if previous_entry else TableDefinition()
    )
    columns = source.read().columns
    if missing_columns := sorted(definition.columns() - set(columns)):
        raise PlanValidationError(
            f"{move.table} has no column {', '.join(missing_columns)}"
        )
    layout = move.layout()
    if layout and not _matches_requested_layout(
        layout, tuple(definition.primary_key), options.tablets
    ):
        raise PlanValidationError(
            f"{move.table} is hash-split already, but not as requested: {layout}"
        )
    had_statistics = source.has_statistics() or bool(
        previous_entry and previous_entry.had_statistics
    )
    return PlannedTable(
        move.table.schema,
        move.table.name,
        move.backup.name,
        state=state.value,
        row_count=row_count,
        data_copy_method=options.copy.method(row_count),
        had_statistics=had_statistics,
        will_analyze=had_statistics and options.analyze,
        layout=layout
        or _choose_layout(
            tuple(definition.primary_key or columns[:1]), row_count, options
        ),
        definition=definition,
    )


def _matches_requested_layout(
    layout: Layout, key_columns: tuple[str, ...], num_tablets: int | None
) -> bool:
    """Return whether the layout matches the request. An unspecified key or tablet count matches any value."""
    key_matches = not key_columns or (layout.hash_columns, layout.sort_columns) == (
        key_columns[:1],
        key_columns,
    )
    return key_matches and num_tablets in (None, layout.tablets)


def _choose_layout(
    key_columns: tuple[str, ...], row_count: int, options: Options
) -> Layout:
    power_of_two = 1 << (row_count // ROWS_PER_TABLET).bit_length()
    return Layout(
        options.tablets or min(max(power_of_two, MIN_TABLETS), MAX_TABLETS),
        key_columns[:1],
        key_columns,
    )
