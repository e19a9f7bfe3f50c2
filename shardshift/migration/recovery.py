"""Recover the state of an interrupted run from a work directory that may have missing or corrupt files.

Every dropped view is saved in both the manifest and its own DDL file, so it can be recovered from either.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

from shardshift.errors import MigrationError
from shardshift.migration.plan import Plan, PlannedView
from shardshift.migration.views import save_definition, load_definition, parse_view_file
from shardshift.plans.manifests import MANIFEST_FILE
from shardshift.sources.files import copy_file, file_names, read_text
from shardshift.sources.warehouse import Table

log = logging.getLogger(__name__)

UNREADABLE_MANIFEST = "unreadable_manifest"
MISSING_VIEW_FILE = "missing_view_file"
VIEWS_LOST = "views_lost"


class RecoveryState:
    """Reads the work directory, repairs files where possible, and logs a warning for each problem.

    ``views`` lists the views the interrupted run still has to recreate; ``warnings`` lists the kinds of problem found.

    :param saved_plan: the work directory's plan, if its manifest is readable.
    :param was_interrupted: whether the catalog shows that a run was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        saved_plan: Plan | None,
        was_interrupted: bool,
    ):
        self._spark, self._work_dir = spark, work_dir
        self.views: list[PlannedView] = []
        self.warnings: list[str] = []
        if saved_plan and saved_plan.in_progress:
            self.views = [
                view
                for view in saved_plan.views_create_order
                if self._has_or_gets_file(view)
            ]
        elif saved_plan is None or was_interrupted:
            self._recover_from_files(has_plan=saved_plan is not None)
            if was_interrupted and not self.views:
                self._warn(
                    VIEWS_LOST,
                    "views that the interrupted run dropped will not be recreated",
                )

    def _has_or_gets_file(self, view: PlannedView) -> bool:
        try:
            load_definition(self._spark, view, self._work_dir)
        except MigrationError:
            self._warn(MISSING_VIEW_FILE, f"{view.ddl_file} is missing or damaged")
            if not view.statement:
                self._warn(VIEWS_LOST, f"{view} will not be recreated")
                return False
            save_definition(self._spark, view, self._work_dir)
        return True

    def _recover_from_files(self, has_plan: bool) -> None:
        """Recover dropped views from their DDL files. Views still in the catalog are recaptured during planning."""
        for file_name in file_names(self._spark, self._work_dir):
            path = f"{self._work_dir}/{file_name}"
            if file_name == MANIFEST_FILE and not has_plan:
                backup_file = f"{file_name}.damaged-{uuid.uuid4().hex[:8]}"
                copy_file(self._spark, path, f"{self._work_dir}/{backup_file}")
                self._warn(
                    UNREADABLE_MANIFEST,
                    f"its unreadable manifest is kept as {backup_file}",
                )
            elif file_name.startswith("view_") and file_name.endswith(".sql"):
                view = parse_view_file(read_text(self._spark, path))
                if view is None:
                    self._warn(
                        VIEWS_LOST,
                        f"{file_name} is damaged, so its view will not be recreated if it was dropped",
                    )
                elif not Table(self._spark, view.schema, view.name).exists():
                    self.views.append(view)

    def _warn(self, kind: str, message: str) -> None:
        self.warnings.append(kind)
        log.warning("Work folder %s: %s", self._work_dir, message)
