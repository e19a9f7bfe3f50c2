"""Execute a migration plan, starting from the current state of each table."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from shardshift.migration.definitions import TableDefinition
from shardshift.migration.plan import Options, Plan, PlannedTable
from shardshift.migration.planner import plan_migration
from shardshift.migration.states import State, TableMove, derive_batch_state
from shardshift.migration.verification import verify_replacement
from shardshift.migration.views import recreate_view, load_definition
from shardshift.operators.copying import copy_rows
from shardshift.operators.statistics import refresh_statistics
from shardshift.sources.warehouse import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A completed action on a table or view, with the time elapsed since the previous step."""

    action: str
    name: str
    detail: str = ""
    seconds: float = 0.0


class Migration:
    """A single attempt to execute a plan. State from earlier attempts comes only from the catalog and work directory.

    :param on_step: callback invoked as each step completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        plan: Plan,
        on_step: Callable[[Step], None] | None = None,
    ):
        self.plan = plan
        self.steps: list[Step] = []
        self._spark = spark
        self._on_step = on_step
        self._last_step_at = time.monotonic()

    def run(self) -> None:
        """Drop the dependent views, migrate the tables sequentially, and recreate the views."""
        states = self.begin()
        with self.undoing_failures():
            if State.READY in states:
                self.drop_views()
            for position, (table, state) in enumerate(zip(self.plan.tables, states), 1):
                log.info(
                    "Table %d of %d: %s.%s",
                    position,
                    len(states),
                    table.schema,
                    table.name,
                )
                if state == State.COMPLETE:
                    self.skip(table)
                else:
                    self.prepare(table, state)
                    self.copy(table)
                    self.finalize(table)
                self.analyze(table)
            self.end()
        timings = ", ".join(
            f"{phase} {seconds:.1f} s" for phase, seconds in self.elapsed().items()
        )
        log.info(
            "Finished %d tables and %d views: %s",
            len(states),
            len(self.plan.views_create_order),
            timings,
        )

    def elapsed(self) -> dict[str, float]:
        """Return this attempt's elapsed seconds per action, plus their ``total``."""
        seconds_by_action = Counter()
        for step in self.steps:
            seconds_by_action[step.action] += step.seconds
        return {**seconds_by_action, "total": seconds_by_action.total()}

    def begin(self) -> list[State]:
        """Detect the table states, validate the saved view definitions, and mark the run as in progress."""
        self._last_step_at = time.monotonic()
        states = {
            str(move.table): move.state() for move in map(self.move, self.plan.tables)
        }
        log.info("The run is %s", derive_batch_state(states))
        for view in self.plan.views_create_order:
            load_definition(self._spark, view, self.plan.work_dir)
        self._save(in_progress=True)
        for name, state in states.items():
            self._done("detect", name, state.value)
        return list(states.values())

    def drop_views(self) -> None:
        """Drop the views in reverse dependency order so that none reads a partially loaded table."""
        for view in reversed(self.plan.views_create_order):
            self._spark.sql(
                f"DROP VIEW IF EXISTS {Table(self._spark, view.schema, view.name).sql}"
            )
            self._done("drop_view", view)

    def skip(self, table: PlannedTable) -> None:
        """Skip an already migrated table, finishing any pending backup cleanup without modifying its rows."""
        move = self.move(table)
        move.drop_backup()
        self._done("skip", move.table)

    def prepare(self, table: PlannedTable, state: State) -> None:
        """Ensure that the backup holds the original rows and an empty replacement has the table's name."""
        move = self.move(table)
        if state == State.READY:
            move.swap_in_replacement(table.layout)
            self._done("create_shell", move.table, f"rows wait in {move.backup}")
        else:
            move.empty_replacement()
            self._done("truncate", move.table)

    def copy(self, table: PlannedTable) -> None:
        """Load the replacement from the backup. A saved plan may be stale, so a row count of zero is recomputed."""
        move = self.move(table)
        backup_df = move.backup.read()
        row_count = table.row_count or backup_df.count()

        def on_commit(buckets: range) -> None:
            self._done("commit_buckets", move.table, f"{buckets[0]} to {buckets[-1]}")

        method = copy_rows(
            backup_df,
            move.table,
            table.layout.sort_columns,
            row_count,
            self.plan.options.copy,
            on_commit,
        )
        self._done("load", move.table, method)

    def finalize(self, table: PlannedTable) -> None:
        """Verify the replacement's row count, layout, checksum and constraints before dropping the backup."""
        move = self.move(table)
        row_count = verify_replacement(move, table)
        self._done("verify", move.table, f"{row_count:,} rows")
        move.drop_backup()
        self._done("drop_backup", move.table)

    def analyze(self, table: PlannedTable) -> None:
        """Compute statistics for the migrated table if the plan requires them and they do not exist yet."""
        migrated_table = self.move(table).table
        if table.will_analyze and not migrated_table.has_statistics():
            refresh_statistics(migrated_table)
            self._done("analyze", migrated_table)

    def end(self) -> None:
        """Recreate the views from their saved definitions in dependency order, and mark the run as finished."""
        for view in self.plan.views_create_order:
            recreate_view(self._spark, view, self.plan.work_dir)
            self._done("create_view", view)
        self._save(in_progress=False)

    def roll_back(self) -> None:
        """Restore partially migrated tables and recreate the views. Completed tables stay migrated."""
        for move in map(self.move, self.plan.tables):
            if move.state() == State.HALF_DONE:
                move.restore()
                self._done("restore", move.table)
            else:
                move.discard_shell()
        self.end()

    @contextmanager
    def undoing_failures(self) -> Iterator[None]:
        """Roll back on error if the plan enables it. The original error is re-raised even if the rollback fails.

        An interrupt such as Ctrl-C does not trigger a rollback, so the run can be resumed where it stopped.
        """
        try:
            yield
        except Exception as error:
            if self.plan.options.rollback:
                try:
                    self.roll_back()
                except Exception as rollback_error:
                    error.add_note(f"The rollback failed as well: {rollback_error}")
            raise

    def move(self, table: PlannedTable) -> TableMove:
        """Return the ``TableMove`` for the planned table and its backup in this session's catalog."""
        live_table = Table(self._spark, table.schema, table.name)
        return TableMove(live_table, live_table.sibling(table.backup_name))

    def _save(self, in_progress: bool) -> None:
        self.plan = replace(self.plan, dry_run=False, in_progress=in_progress)
        self.plan.save(self._spark)

    def _done(self, action: str, relation: object, detail: str = "") -> None:
        started_at, self._last_step_at = self._last_step_at, time.monotonic()
        step = Step(action, str(relation), detail, self._last_step_at - started_at)
        self.steps.append(step)
        log.info("%-14s %s %s", step.action, step.name, step.detail)
        if self._on_step:
            self._on_step(step)


def migrate(
    spark: SparkSession,
    tables: Sequence[str],
    work_dir: str,
    definitions: Mapping[str, TableDefinition] | None = None,
    options: Options = Options(),
    schema: str | None = None,
    execute: bool = False,
    on_step: Callable[[Step], None] | None = None,
) -> Migration:
    """Build a plan with ``plan_migration`` and run it if ``execute`` is true.

    To resume an interrupted run, call this again with the same tables and work directory.
    """
    migration = Migration(
        spark,
        plan_migration(spark, tables, work_dir, definitions, options, schema),
        on_step,
    )
    if execute:
        migration.run()
    return migration
