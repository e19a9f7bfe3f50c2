"""The migration plan, and the manifest that persists it in the work directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shardshift.errors import PlanValidationError
from shardshift.migration.definitions import TableDefinition
from shardshift.operators.copying import CopyOptions
from shardshift.plans.manifests import MANIFEST_FILE
from shardshift.session import create_local_dataframe
from shardshift.sources.files import read_text, write_text
from shardshift.sources.warehouse import Layout

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Options:
    """Execution options for a migration. None of them affect the resulting rows.

    :param tablets: number of tablets per target table; derived from its row count by default.
    :param analyze: refresh statistics for tables that already had them.
    :param rollback: on failure, restore the partially migrated table and the views.
    :param view_schemas: schemas to search for dependent views, in addition to the tables' own; ``*`` means all.
    """

    copy: CopyOptions = CopyOptions()
    tablets: int | None = None
    analyze: bool = True
    rollback: bool = True
    view_schemas: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.tablets is not None and self.tablets < 1:
            raise PlanValidationError(
                f"A table needs at least one tablet, not {self.tablets}"
            )


@dataclass(frozen=True)
class PlannedTable:
    """A table to migrate. When resuming an earlier run, the row count and statistics come from its backup."""

    schema: str
    name: str
    backup_name: str
    state: str
    row_count: int
    data_copy_method: str
    had_statistics: bool
    will_analyze: bool
    layout: Layout
    definition: TableDefinition

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> PlannedTable:
        layout = fields["layout"]
        nested = {
            "layout": Layout(
                layout["tablets"],
                tuple(layout["hash_columns"]),
                tuple(layout["sort_columns"]),
            ),
            "definition": TableDefinition.from_json(fields["definition"]),
        }
        return cls(**{**fields, **nested})


@dataclass(frozen=True)
class PlannedView:
    """A view to drop and recreate.

    :param depends_on: other views in the plan that it reads, directly or transitively.
    :param ddl_file: path to its saved DDL, relative to the work directory so that the directory can be moved.
    :param namespace: the current schema when the view was defined; ``settings`` holds the settings in effect then.
    :param statement: a backup copy of the DDL, used to restore the file if it is missing.
    """

    schema: str
    name: str
    depends_on: Sequence[str]
    ddl_file: str
    namespace: str
    settings: Mapping[str, str]
    statement: str = ""

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"


@dataclass(frozen=True)
class Plan:
    """A migration plan, with tables in load order and views in creation order.

    :param in_progress: a run has started and not yet restored everything, so views may exist only in this plan.
    :param warnings: the types of corruption found in the work directory during planning; see ``recovery``.
    """

    work_dir: str
    options: Options
    tables: Sequence[PlannedTable]
    views_create_order: Sequence[PlannedView]
    dry_run: bool = True
    in_progress: bool = False
    warnings: Sequence[str] = ()

    def save(self, spark: SparkSession) -> None:
        """Write the manifest, atomically replacing any existing one in the work directory."""
        fields = asdict(self)
        fields["views_drop_order"] = fields["views_create_order"][::-1]
        write_text(
            spark,
            f"{self.work_dir}/{MANIFEST_FILE}",
            json.dumps(fields, indent=2, ensure_ascii=False) + "\n",
        )

    @classmethod
    def load(cls, spark: SparkSession, work_dir: str) -> Plan | None:
        """Load the plan from ``work_dir``. Return None if it is missing or unreadable; the latter logs a warning."""
        path = f"{work_dir}/{MANIFEST_FILE}"
        try:
            text = read_text(spark, path)
            return None if text is None else cls._from_json(json.loads(text), work_dir)
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            log.warning("The manifest %s cannot be read: %r", path, error)
            return None

    @classmethod
    def _from_json(cls, fields: Mapping[str, Any], work_dir: str) -> Plan:
        options = Options(
            **{**fields["options"], "copy": CopyOptions(**fields["options"]["copy"])}
        )
        tables = [PlannedTable.from_json(table) for table in fields["tables"]]
        views = [PlannedView(**view) for view in fields["views_create_order"]]
        return cls(
            work_dir, options, tables, views, fields["dry_run"], fields["in_progress"]
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per table, for review before executing the plan."""
        rows = [
            (
                table.name,
                load_order,
                table.row_count,
                table.data_copy_method,
                table.backup_name,
            )
            for load_order, table in enumerate(self.tables, 1)
        ]
        schema = "table_name string, load_order int, row_count bigint, copy_method string, backup_name string"
        return create_local_dataframe(spark, rows, schema)
