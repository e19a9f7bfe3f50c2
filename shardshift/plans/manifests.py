"""Read and write run manifests: one JSON document per run that lets a retry recover the original plan."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from shardshift.functions.names import display_name, script_file_name
from shardshift.plans.script_files import CREATE_ENDING, POST_CREATE_ENDING
from shardshift.sources.files import with_file_contents, write_files

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
_SCRIPT_SUFFIXES = {"create": CREATE_ENDING, "post": POST_CREATE_ENDING, "view": ".sql"}

_VIEW_ENTRY_SCHEMA = "struct<schema: string, name: string, oid: bigint, depends_on: array<string>, ddl_file: string>"
_TABLE_ENTRY_SCHEMA = """struct<
    schema: string, name: string, oid: bigint, relkind: string, is_colocated: boolean, source_oid: bigint,
    resuming: boolean, backup_name: string, row_count: bigint, data_copy_method: string, had_statistics: boolean,
    will_analyze: boolean, create_table_sql: string, post_create_sql: string>"""
MANIFEST_SCHEMA = f"""
    run_id bigint, dry_run boolean, work_dir string, copy_threads int, analyze_if_had_stats boolean,
    tables array<{_TABLE_ENTRY_SCHEMA}>,
    views_create_order array<{_VIEW_ENTRY_SCHEMA}>, views_drop_order array<{_VIEW_ENTRY_SCHEMA}>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


class PreviousManifests:
    """Manifests from previous attempts, looked up in ``files`` by each run's work directory."""

    def __init__(self, runs: DataFrame, files: DataFrame):
        self._files = files
        manifest_paths = runs.selectExpr(
            "run_id", "work_dir", f"concat(work_dir, '/{MANIFEST_FILE}') AS file_path"
        )
        self._manifests = (
            files.filter(col("file_path").endswith(MANIFEST_FILE))
            .join(manifest_paths, ["run_id", "file_path"])
            .select(
                "run_id",
                "work_dir",
                "file_path",
                _extract_view_entries(col("body")).alias("listed"),
            )
        )

    def views(self) -> DataFrame:
        """Return the views that have a schema, name and DDL file, renumbered in manifest order."""
        # A run's entries come from a single document, so they fit in one window partition.
        run_window = Window.partitionBy("run_id")
        position = row_number().over(run_window.orderBy("pos"))
        return (
            self._entries()
            .dropna(subset=["schema", "name", "ddl_path"])
            .select(
                "run_id",
                position.alias("create_order"),
                (F.count("*").over(run_window) + 1 - position)
                .cast("int")
                .alias("drop_order"),
                expr("schema AS schema_name"),
                expr("name AS view_name"),
                expr("coalesce(oid, 0) AS manifest_oid"),
                expr("coalesce(depends_on, array()) AS depends_on"),
                "ddl_path",
            )
        )

    def problems(self) -> DataFrame:
        """Return ``(run_id, problem, file_path)`` for each unreadable manifest and missing view file."""
        unreadable = self._manifests.filter("listed IS NULL")
        missing = self._entries().filter("ddl_path IS NULL")
        return unreadable.selectExpr(
            "run_id", "'unreadable_manifest' AS problem", "file_path"
        ).union(missing.selectExpr("run_id", "'missing_view_file'", "ddl_file"))

    def warn_of_problems(self) -> None:
        """Log a warning for each problem type, with its count and an example path."""
        for problem, count, path in (
            self.problems()
            .groupBy("problem")
            .agg(F.count("*"), F.min("file_path"))
            .collect()
        ):
            log.warning("%s: %d, such as %s", problem, count, path)

    def _entries(self) -> DataFrame:
        """Return the view entries with their resolved ``ddl_path``.

        Prefer the recorded path, falling back to the current work directory in case it was moved.
        """
        entries = (
            self._manifests.select("run_id", "work_dir", posexplode_outer("listed"))
            .filter("pos IS NOT NULL")
            .select(
                "run_id",
                "work_dir",
                "pos",
                inline(array(from_json("col", _VIEW_ENTRY_SCHEMA))),
            )
            .withColumn(
                "moved_file",
                expr("concat(work_dir, '/', substring_index(ddl_file, '/', -1))"),
            )
        )
        for path_col in ("ddl_file", "moved_file"):
            existing_files = self._files.selectExpr(
                "run_id", f"file_path AS {path_col}", f"file_path AS found_{path_col}"
            )
            entries = entries.join(existing_files, ["run_id", path_col], "left")
        return entries.withColumn(
            "ddl_path", coalesce("found_ddl_file", "found_moved_file")
        )


def _extract_view_entries(body: Column) -> Column:
    """Extract the ``views_create_order`` entries as raw JSON, or null if the body is not one complete object.

    Spark's parser stops after the first value and returns partial results for malformed JSON. Wrapping
    the body in an envelope that must have exactly two keys detects truncation and trailing content.
    Entries are kept as strings so that one malformed entry does not invalidate the others.
    """
    envelope = concat(lit('{"manifest": '), body, lit(', "complete": true}'))
    schema = "manifest struct<views_create_order: array<string>>, complete boolean, unparsed string"
    valid_envelopes = F.filter(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
        lambda parsed: parsed.complete & parsed.unparsed.isNull(),
    )
    return when(
        size(json_object_keys(envelope)) == 2,
        get(valid_envelopes, 0)["manifest"]["views_create_order"],
    )


def run_folder(root: str) -> Column:
    """Return the work directory path for each row's run."""
    return concat(lit(f"{root.rstrip('/')}/"), "run_id")


def script_name(kind: str, name_col: str) -> Column:
    """Build the file name of a ``create``, ``post`` or ``view`` script from ``schema_name`` and ``name_col``."""
    return script_file_name(
        "view" if kind == "view" else "table",
        col("schema_name"),
        col(name_col),
        _SCRIPT_SUFFIXES[kind],
    )


def build_manifests(
    runs: DataFrame, tables: DataFrame, views: DataFrame, root: str
) -> DataFrame:
    """Build one ``MANIFEST_SCHEMA`` row per ``FleetPlan`` run, with all script paths under its work directory."""

    def build_script_path(kind: str, name_col: str) -> Column:
        return concat_ws("/", run_folder(root), script_name(kind, name_col))

    table_entry = struct(
        expr("schema_name AS schema"),
        expr("rel_name AS name"),
        expr("rel_oid AS oid"),
        # Only ordinary tables are planned, and they resume if and only if they are no longer colocated.
        expr("'r' AS relkind"),
        expr("NOT resuming AS is_colocated"),
        "source_oid",
        "resuming",
        "backup_name",
        "row_count",
        expr("copy_method AS data_copy_method"),
        "had_statistics",
        "will_analyze",
        when(~col("resuming"), build_script_path("create", "rel_name")).alias(
            "create_table_sql"
        ),
        build_script_path("post", "rel_name").alias("post_create_sql"),
    )
    view_entry = expr(
        "struct(schema_name AS schema, view_name AS name, view_oid AS oid, depends_on)"
    )
    view_entry = view_entry.withField(
        "ddl_file", build_script_path("view", "view_name")
    )
    return (
        runs.join(
            _collect_ordered_list(tables, "load_order", table_entry, "tables"),
            "run_id",
            "left",
        )
        .join(
            _collect_ordered_list(views, "create_order", view_entry, "views"),
            "run_id",
            "left",
        )
        .withColumn("work_dir", run_folder(root))
        .selectExpr(
            "run_id",
            "NOT do_execute AS dry_run",
            "work_dir",
            "copy_threads",
            "NOT no_analyze AS analyze_if_had_stats",
            "coalesce(tables, array()) AS tables",
            "coalesce(views, array()) AS views_create_order",
            "coalesce(reverse(views), array()) AS views_drop_order",
        )
    )


def _collect_ordered_list(
    df: DataFrame, order_col: str, entry: Column, output_col: str
) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct(order_col, entry.alias("entry"))))
    return df.groupBy("run_id").agg(sorted_entries["entry"].alias(output_col))


def write_manifests(manifests: DataFrame, root: str) -> None:
    """Write each manifest to ``RUN_ID/manifest.json``, overwriting any existing file."""
    json_text = to_json(
        struct(*manifests.columns), {"pretty": "true", "ignoreNullFields": "false"}
    )
    write_files(
        manifests.select(
            _manifest_path(), concat(json_text, lit("\n")).alias("content")
        ),
        root,
    )


def read_manifests(runs: DataFrame, root: str) -> DataFrame:
    """Read the output of ``write_manifests`` for the given runs, failing on a schema mismatch."""
    raw_manifests = with_file_contents(runs.select(_manifest_path()), root).filter(
        "content IS NOT NULL"
    )
    return raw_manifests.select(
        inline(array(from_json("content", MANIFEST_SCHEMA, {"mode": "FAILFAST"})))
    )


def _manifest_path() -> Column:
    return concat("run_id", lit(f"/{MANIFEST_FILE}")).alias("path")


def summarize_manifests(manifests: DataFrame) -> DataFrame:
    """Return each manifest's options and its table and view names, in manifest order."""

    def get_display_names(entries_col: str) -> Column:
        return transform(
            entries_col, lambda entry: display_name(entry["schema"], entry["name"])
        )

    return manifests.select(
        "run_id",
        "dry_run",
        "copy_threads",
        "analyze_if_had_stats",
        get_display_names("tables").alias("table_names"),
        get_display_names("views_create_order").alias("views_create"),
        get_display_names("views_drop_order").alias("views_drop"),
        expr("array_contains(tables.resuming, true) AS any_resuming"),
        expr("array_contains(tables.will_analyze, true) AS any_analyze"),
    )
