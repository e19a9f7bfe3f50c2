"""Manage each run's resumable work folder, ``ROOT/RUN_ID``, which holds its manifest and all referenced scripts."""

from __future__ import annotations

import logging
from functools import cached_property
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, max_by, struct

from shardshift.plans import capture, manifests
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.session import run_concurrently, union_all
from shardshift.sources.files import with_file_contents, write_files
from shardshift.workspace import (
    materialize,
    materialize_with_count,
    ensure_min_partitions,
)

log = logging.getLogger(__name__)

_EXPORT_KEY = ["run_id", "dump_kind", "schema_name", "exported_name"]


class WorkFolders:
    """The scripts for a plan's accepted runs, each built from the run's latest export that lists the object.

    If a table that must be recreated is missing from that export, only its own run is blocked.
    """

    def __init__(self, plan: FleetPlan):
        self._plan, self._fleet = plan, plan.fleet

    @cached_property
    def tables(self) -> DataFrame:
        """The plan's tables with ``create_sql``, ``post_sql``, the raw ``statements`` of both, and ``is_missing``."""
        exports = union_all(
            [
                capture.capture_tables(self._dumps("table"), "kind", "statements"),
                capture.capture_backups(
                    self._dumps("backup"), "kind", "statements", "rel_name"
                ),
            ]
        )
        planned = self._plan.tables.selectExpr(
            "*",
            "IF(resuming, 'backup', 'table') AS dump_kind",
            "IF(resuming, backup_name, rel_name) AS exported_name",
        )
        latest = _get_latest_exports(
            exports, "rel_name", "create_sql", "post_sql", "statements"
        )
        is_missing = expr("NOT resuming AND coalesce(array_size(statements), 0) = 0")
        return materialize(
            planned.join(latest, _EXPORT_KEY, "left").withColumn(
                "is_missing", is_missing
            ),
            "captured",
        )

    @cached_property
    def missing(self) -> DataFrame:
        """Missing tables that block their runs: ``(run_id, position, schema_name, object_name)``. Logged if any."""
        missing = self.tables.filter("is_missing")
        missing = missing.selectExpr(
            "run_id", "load_order AS position", "schema_name", "rel_name AS object_name"
        )
        missing, count = materialize_with_count(missing, "missing")
        if count:
            example = missing.select("schema_name", "object_name", "run_id").first()
            log.error(
                "%d tables are in no export and stop their runs, such as %s.%s of run %d",
                count,
                *example,
            )
        return missing

    def going_ahead(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of ``df`` whose run is blocked by a missing table."""
        return df.join(self.missing, "run_id", "anti")

    def write(self, root: str) -> DataFrame:
        """Write or overwrite the work folders of the runs that are not blocked, and return those runs.

        Scripts are written first so that a manifest never references a file that does not exist yet.
        """
        plan = self._plan
        spark = self._fleet.runs.sparkSession
        run_concurrently(spark, call, [lambda: self.missing, plan.warn_of_lost_views])
        views = plan.views.filter("origin = 'catalog'")
        views = views.selectExpr(
            "*", "'view' AS dump_kind", "view_name AS exported_name"
        )
        latest = _get_latest_exports(
            capture.capture_views(self._dumps("view"), "kind"), "view_name", "view_sql"
        )
        scripts = (
            _files(
                self.tables.filter("NOT resuming"), "create", "rel_name", "create_sql"
            ),
            _files(self.tables, "post", "rel_name", "post_sql"),
            _files(
                views.join(latest, _EXPORT_KEY, "left"), "view", "view_name", "view_sql"
            ),
        )
        write_files(self.going_ahead(union_all(scripts)), root)
        runs = self.going_ahead(plan.accepted_runs)
        write_plans(plan, runs, root)
        return runs

    def _dumps(self, kind: str) -> DataFrame:
        dumps = ensure_min_partitions(
            self._fleet.dumps.filter(col("kind") == kind)
        ).fillna({"sql_text": ""})
        return capture.with_run_options(
            dumps.join(self._plan.accepted_runs, "run_id", "semi"), self._fleet.runs
        )


def write_plans(plan: FleetPlan, runs: DataFrame, root: str) -> None:
    """Write or overwrite the manifests of ``runs``, and copy the view files that exist only in a previous attempt."""
    saved_files = plan.fleet.files.selectExpr("run_id", "file_path AS ddl_path", "body")
    saved_views = plan.views.join(saved_files, ["run_id", "ddl_path"]).join(
        runs, "run_id", "semi"
    )
    write_files(_files(saved_views, "view", "view_name", "body"), root)
    manifests.write_manifests(
        manifests.build_manifests(runs, plan.tables, plan.views, root), root
    )
    log.info("The manifests are in %s/RUN_ID", root)


def read_scripts(runs: DataFrame, root: str) -> DataFrame:
    """Return ``(run_id, kind, position, schema_name, object_name, script)`` for each file in the runs' manifests.

    ``script`` is null if the file is missing. Paths resolve against ``root``, so a relocated root still works.
    """
    entry_template = """struct('{0}' AS kind, i + 1 AS position, item.schema AS schema_name, item.name AS object_name,
                      substring_index(item.{1}, '/', -1) AS file_name)"""
    array_exprs = (
        f"transform({array_column}, (item, i) -> {entry_template.format(kind, path_field)})"
        for array_column, kind, path_field in (
            ("tables", "create", "create_table_sql"),
            ("tables", "post", "post_create_sql"),
            ("views_create_order", "view", "ddl_file"),
        )
    )
    entries = manifests.read_manifests(runs, root).selectExpr(
        "run_id", f"inline(concat({', '.join(array_exprs)}))"
    )
    entries = entries.filter("file_name IS NOT NULL").withColumn(
        "path", concat_ws("/", "run_id", "file_name")
    )
    # Repartition by path so that multiple tasks can read the scripts of one large run in parallel.
    scripts = with_file_contents(entries.repartition("path"), root)
    return scripts.drop("file_name", "path").withColumnRenamed("content", "script")


def _get_latest_exports(
    exports: DataFrame, name_column: str, *columns: str
) -> DataFrame:
    """Return ``columns`` for each listed object from the export with the highest ``dump_id``."""
    grouped = exports.withColumnsRenamed(
        {"kind": "dump_kind", name_column: "exported_name"}
    ).groupBy(*_EXPORT_KEY)
    return grouped.agg(max_by(struct(*columns), "dump_id").alias("latest")).select(
        *_EXPORT_KEY, "latest.*"
    )


def _files(df: DataFrame, kind: str, name_column: str, sql_column: str) -> DataFrame:
    path = concat_ws("/", "run_id", manifests.script_name(kind, name_column))
    return df.select(
        "run_id",
        path.alias("path"),
        concat_ws("", sql_column, lit("\n")).alias("content"),
    )
